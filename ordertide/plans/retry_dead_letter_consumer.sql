-- Cancellations fail all three tries and are dead-lettered; everything else succeeds at once.
SELECT "partition", "offset", eventId AS event_id,
       CASE WHEN eventType = 'OrderCancelled' THEN 3 ELSE 1 END AS attempts,
       CASE WHEN eventType = 'OrderCancelled' THEN 'dead_letter' ELSE 'processed' END AS outcome
FROM order_events
QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY broker_ts) = 1
