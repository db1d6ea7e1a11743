-- Every message once, columns as stored.
SELECT eventId, eventType, entityId, "timestamp", source, version, payload, "partition", "offset", broker_ts
FROM order_events
QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY broker_ts) = 1
