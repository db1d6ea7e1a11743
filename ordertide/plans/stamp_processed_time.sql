-- Transformed-event form with a fixed processing time of 2025-07-01T00:00:00.
SELECT "partition", "offset", eventId, eventType, entityId, "timestamp",
       '2025-07-01T00:00:00' AS processedAt, source, version, payload
FROM order_events
WHERE payload IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY broker_ts) = 1
