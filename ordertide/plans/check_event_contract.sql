-- Required OrderEvent fields that are NULL, in schema order.
WITH m AS (
  SELECT * FROM order_events
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY broker_ts) = 1
), f AS (
  SELECT "partition", "offset",
         list_filter([
           CASE WHEN eventId IS NULL THEN 'eventId' END,
           CASE WHEN eventType IS NULL THEN 'eventType' END,
           CASE WHEN entityId IS NULL THEN 'entityId' END,
           CASE WHEN "timestamp" IS NULL THEN 'timestamp' END,
           CASE WHEN source IS NULL THEN 'source' END,
           CASE WHEN version IS NULL THEN 'version' END,
           CASE WHEN payload IS NULL THEN 'payload' END,
           CASE WHEN payload IS NOT NULL AND payload.orderId IS NULL THEN 'payload.orderId' END,
           CASE WHEN payload IS NOT NULL AND payload.customerId IS NULL THEN 'payload.customerId' END,
           CASE WHEN payload IS NOT NULL AND payload.amount IS NULL THEN 'payload.amount' END,
           CASE WHEN payload IS NOT NULL AND payload.currency IS NULL THEN 'payload.currency' END,
           CASE WHEN payload IS NOT NULL AND payload.status IS NULL THEN 'payload.status' END
         ], lambda x: x IS NOT NULL) AS missing
  FROM m
)
SELECT "partition", "offset", len(missing) = 0 AS valid, missing FROM f
