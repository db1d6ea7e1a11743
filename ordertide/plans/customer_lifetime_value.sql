-- Per customer over unique messages with a parseable time: span, distinct orders, payments, cancellations.
WITH m AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:\d{2})?)?')
                 THEN TRY_CAST(regexp_replace("timestamp", '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS et
  FROM order_events
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY broker_ts) = 1
), v AS (
  SELECT * FROM m WHERE payload.customerId IS NOT NULL AND et IS NOT NULL
)
SELECT payload.customerId AS customer_id,
       MIN(et) AS first_event, MAX(et) AS last_event,
       COUNT(DISTINCT payload.orderId) AS orders,
       COUNT(*) FILTER (WHERE eventType = 'OrderPaid' AND payload.amount IS NOT NULL) AS payments,
       COALESCE(CAST(SUM(CAST(payload.amount AS DECIMAL(24,6))) FILTER (WHERE eventType = 'OrderPaid') AS DOUBLE), 0.0) AS paid_total,
       COUNT(*) FILTER (WHERE eventType = 'OrderCancelled') AS cancellations,
       CASE WHEN COUNT(DISTINCT payload.orderId) > 0
            THEN (COUNT(*) FILTER (WHERE eventType = 'OrderCancelled')) / COUNT(DISTINCT payload.orderId) END AS cancellation_rate
FROM v GROUP BY payload.customerId
