-- Brute force: each payment joined with the same customer's payments at or before it
-- in (event time, broker_ts, partition, offset) order.
WITH m AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:\d{2})?)?')
                 THEN TRY_CAST(regexp_replace("timestamp", '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS et
  FROM order_events
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY broker_ts) = 1
), p AS (
  SELECT "partition" AS p, "offset" AS o, broker_ts AS b, payload.customerId AS c, payload.amount AS a, et
  FROM m
  WHERE eventType = 'OrderPaid' AND payload IS NOT NULL AND payload.customerId IS NOT NULL
    AND payload.amount IS NOT NULL AND et IS NOT NULL
)
SELECT x.p AS "partition", x.o AS "offset", x.c AS customer_id,
       CAST(SUM(CAST(y.a AS DECIMAL(24,6))) AS DOUBLE) AS total_amount,
       'RUB' AS currency, x.et AS "timestamp"
FROM p x JOIN p y ON x.c = y.c AND (y.et < x.et OR (y.et = x.et AND (y.b < x.b OR (y.b = x.b AND (y.p < x.p OR (y.p = x.p AND y.o <= x.o))))))
GROUP BY x.p, x.o, x.c, x.et
