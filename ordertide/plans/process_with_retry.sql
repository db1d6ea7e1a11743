-- Cancellations fail all three tries with the default handler's message.
SELECT "partition", "offset",
       CASE WHEN eventType = 'OrderCancelled' THEN 3 ELSE 1 END AS attempts,
       CASE WHEN eventType = 'OrderCancelled' THEN 'cancelled order handler raised' END AS error
FROM order_events
QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY broker_ts) = 1
