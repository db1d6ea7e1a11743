-- Open orders per customer after the merge; only exact 'created' counts.
WITH m AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:\d{2})?)?')
                 THEN TRY_CAST(regexp_replace("timestamp", '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS et
  FROM order_events
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY broker_ts) = 1
), l AS (
  SELECT payload.orderId AS order_id, payload.customerId AS customer_id,
         CASE eventType WHEN 'OrderCreated' THEN 'created' WHEN 'OrderPaid' THEN 'paid'
                        WHEN 'OrderCancelled' THEN 'cancelled' ELSE 'unknown' END AS status
  FROM m WHERE payload IS NOT NULL AND payload.orderId IS NOT NULL AND et IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payload.orderId
                             ORDER BY et DESC, broker_ts DESC, "partition" DESC, "offset" DESC) = 1
), merged AS (
  SELECT CASE WHEN l.order_id IS NOT NULL THEN l.customer_id ELSE s.customer_id END AS customer_id,
         CASE WHEN l.order_id IS NOT NULL THEN l.status ELSE s.status END AS status
  FROM order_store s FULL OUTER JOIN l ON s.order_id = l.order_id
)
SELECT customer_id, COUNT(*) AS open_orders FROM merged WHERE status = 'created' GROUP BY customer_id
