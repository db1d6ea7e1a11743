-- Brute force: event-time 60 s sum vs the stream's effective-time 60 s sum per payment.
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
), q AS (
  SELECT *, MAX(et) OVER (PARTITION BY c ORDER BY b, p, o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e
  FROM p
), replay AS (
  SELECT x.p, x.o, x.c, x.et, SUM(CAST(y.a AS DECIMAL(24,6))) AS s
  FROM p x JOIN p y ON x.c = y.c
   AND (y.et < x.et OR (y.et = x.et AND (y.b < x.b OR (y.b = x.b AND (y.p < x.p OR (y.p = x.p AND y.o <= x.o))))))
   AND y.et > x.et - INTERVAL 60 SECOND
  GROUP BY x.p, x.o, x.c, x.et
), live AS (
  SELECT x.p, x.o, x.e, SUM(CAST(y.a AS DECIMAL(24,6))) AS s
  FROM q x JOIN q y ON x.c = y.c
   AND (y.b < x.b OR (y.b = x.b AND (y.p < x.p OR (y.p = x.p AND y.o <= x.o))))
   AND y.e > x.e - INTERVAL 60 SECOND
  GROUP BY x.p, x.o, x.e
)
SELECT r.p AS "partition", r.o AS "offset", r.c AS customer_id, r.et AS event_time, l.e AS effective_time,
       CAST(r.s AS DOUBLE) AS replay_amount, CAST(l.s AS DOUBLE) AS stream_amount,
       CAST(l.s - r.s AS DOUBLE) AS drift
FROM replay r JOIN live l ON r.p = l.p AND r.o = l.o
WHERE r.s <> l.s
