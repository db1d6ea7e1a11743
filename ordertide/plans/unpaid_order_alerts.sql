WITH messages AS (
  SELECT DISTINCT "partition", "offset", broker_ts, eventId, eventType, payload.orderId AS order_id,
    payload.customerId AS customer_id, TRY_CAST(regexp_replace(timestamp, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) AS event_time
  FROM order_events
  WHERE payload.orderId IS NOT NULL
    AND regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:\d{2})?)?')
), created AS (
  SELECT *, broker_ts + INTERVAL 30 MINUTE AS alert_at FROM messages
  WHERE eventType = 'OrderCreated' AND event_time IS NOT NULL
  QUALIFY eventId IS NULL OR row_number() OVER (PARTITION BY eventId ORDER BY broker_ts, "partition", "offset") = 1
)
SELECT "partition", "offset", order_id, customer_id, alert_at FROM created c
WHERE alert_at <= (SELECT max(broker_ts) FROM order_events) AND NOT EXISTS (
  FROM messages m WHERE m.order_id = c.order_id AND m.eventType IN ('OrderPaid', 'OrderCancelled')
    AND m.event_time >= c.event_time AND m.broker_ts <= c.alert_at)
