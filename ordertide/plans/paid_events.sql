-- Unique messages whose type is exactly OrderPaid.
SELECT eventId, eventType, entityId, "timestamp", source, version, payload, "partition", "offset", broker_ts
FROM order_events
WHERE eventType = 'OrderPaid'
QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY broker_ts) = 1
