WITH messages AS (
  SELECT DISTINCT "partition", "offset", broker_ts, eventId, eventType, payload.orderId AS order_id,
    TRY_CAST(regexp_replace(timestamp, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) AS event_time
  FROM order_events
  WHERE payload.orderId IS NOT NULL
    AND regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:\d{2})?)?')
), events AS (
  SELECT * FROM messages WHERE event_time IS NOT NULL
  QUALIFY eventId IS NULL OR row_number() OVER (PARTITION BY eventId ORDER BY broker_ts, "partition", "offset") = 1
), numbered AS (
  SELECT *, count(*) FILTER (eventType = 'OrderCreated')
    OVER (PARTITION BY order_id ORDER BY event_time, broker_ts, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS purchase
  FROM events
), bought AS (
  SELECT
    min(event_time) FILTER (eventType = 'OrderCreated') AS created_at,
    arg_min(eventType, (event_time, broker_ts, "partition", "offset")) FILTER (eventType IN ('OrderPaid', 'OrderCancelled')) AS decision,
    min(event_time) FILTER (eventType IN ('OrderPaid', 'OrderCancelled')) AS decided_at
  FROM numbered WHERE purchase > 0 GROUP BY order_id, purchase
)
SELECT
  CAST(created_at AS DATE) AS day,
  count(*) AS created,
  count(*) FILTER (decision = 'OrderPaid') AS paid,
  count(*) FILTER (decision = 'OrderCancelled') AS cancelled,
  count(*) FILTER (decision IS NULL) AS open,
  median(epoch_us(decided_at) - epoch_us(created_at)) FILTER (decision = 'OrderPaid') / 1e6 AS median_pay_seconds
FROM bought GROUP BY 1
