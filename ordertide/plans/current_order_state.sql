-- Latest message per order by (event time, broker_ts, partition, offset).
WITH m AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:\d{2})?)?')
                 THEN TRY_CAST(regexp_replace("timestamp", '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS et
  FROM order_events
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY broker_ts) = 1
), r AS (
  SELECT *, row_number() OVER (PARTITION BY payload.orderId
                               ORDER BY et DESC, broker_ts DESC, "partition" DESC, "offset" DESC) AS rn
  FROM m WHERE payload IS NOT NULL AND payload.orderId IS NOT NULL AND et IS NOT NULL
)
SELECT payload.orderId AS order_id, payload.customerId AS customer_id,
       CASE eventType WHEN 'OrderCreated' THEN 'created' WHEN 'OrderPaid' THEN 'paid'
                      WHEN 'OrderCancelled' THEN 'cancelled' ELSE 'unknown' END AS status,
       et AS updated_at
FROM r WHERE rn = 1
