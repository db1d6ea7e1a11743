-- Transformed record per valid message, plus running total and 60 s effective-time sum per payment.
WITH m AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:\d{2})?)?')
                 THEN TRY_CAST(regexp_replace("timestamp", '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS et
  FROM order_events
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY broker_ts) = 1
), v AS (
  SELECT * FROM m WHERE payload IS NOT NULL AND payload.customerId IS NOT NULL
    AND payload.amount IS NOT NULL AND et IS NOT NULL
), p0 AS (
  SELECT "partition" AS p, "offset" AS o, broker_ts AS b, payload.customerId AS c, payload.amount AS a, et
  FROM v WHERE eventType = 'OrderPaid'
), p AS (
  SELECT *, MAX(et) OVER (PARTITION BY c ORDER BY b, p, o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e
  FROM p0
)
SELECT 'orders-transformed' AS topic, "partition", "offset", eventId AS "key", payload.amount AS "value" FROM v
UNION ALL
SELECT 'customer-order-totals', x.p, x.o, x.c, CAST(SUM(CAST(y.a AS DECIMAL(24,6))) AS DOUBLE)
FROM p x JOIN p y ON x.c = y.c AND (y.b < x.b OR (y.b = x.b AND (y.p < x.p OR (y.p = x.p AND y.o <= x.o)))) GROUP BY x.p, x.o, x.c
UNION ALL
SELECT 'orders-windowed-count', x.p, x.o, x.c, CAST(SUM(CAST(y.a AS DECIMAL(24,6))) AS DOUBLE)
FROM p x JOIN p y ON x.c = y.c AND (y.b < x.b OR (y.b = x.b AND (y.p < x.p OR (y.p = x.p AND y.o <= x.o)))) AND y.e > x.e - INTERVAL 60 SECOND GROUP BY x.p, x.o, x.c
