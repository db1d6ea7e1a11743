-- Brute force: newest earlier-arrived payment time per payment, then a daily summary.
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
), n AS (
  SELECT x.p, x.o, x.et, MAX(y.et) AS newest
  FROM p x LEFT JOIN p y ON x.c = y.c
   AND (y.b < x.b OR (y.b = x.b AND (y.p < x.p OR (y.p = x.p AND y.o < x.o))))
  GROUP BY x.p, x.o, x.et
)
SELECT CAST(et AS DATE) AS day,
       COUNT(*) AS payments,
       COUNT(*) FILTER (WHERE et < newest) AS late_payments,
       COUNT(*) FILTER (WHERE et < newest) / COUNT(*) AS late_share,
       AVG((epoch_us(newest) - epoch_us(et)) / 1e6) FILTER (WHERE et < newest) AS mean_lateness_seconds,
       MAX((epoch_us(newest) - epoch_us(et)) / 1e6) FILTER (WHERE et < newest) AS max_lateness_seconds
FROM n GROUP BY 1
