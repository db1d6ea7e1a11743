WITH messages AS (
  SELECT DISTINCT "partition", "offset", broker_ts, payload.orderId AS order_id, payload.customerId AS customer_id,
    CASE eventType WHEN 'OrderCreated' THEN 'created' WHEN 'OrderPaid' THEN 'paid' WHEN 'OrderCancelled' THEN 'cancelled' ELSE 'unknown' END AS status,
    TRY_CAST(regexp_replace(timestamp, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) AS event_time
  FROM order_events
  WHERE payload.orderId IS NOT NULL
    AND regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:\d{2})?)?')
), points AS (
  SELECT order_id, customer_id, status, event_time FROM messages WHERE event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, event_time ORDER BY broker_ts DESC, "partition" DESC, "offset" DESC) = 1
  UNION ALL
  SELECT order_id, customer_id, status, NULL FROM order_store
), compared AS (
  SELECT *, row_number() OVER by_time = 1 OR customer_id IS DISTINCT FROM lag(customer_id) OVER by_time
    OR status IS DISTINCT FROM lag(status) OVER by_time AS changed
  FROM points WINDOW by_time AS (PARTITION BY order_id ORDER BY event_time NULLS FIRST)
)
SELECT order_id, row_number() OVER by_time AS version, customer_id, status,
  event_time AS valid_from, lead(event_time) OVER by_time AS valid_to
FROM compared WHERE changed WINDOW by_time AS (PARTITION BY order_id ORDER BY event_time NULLS FIRST)
