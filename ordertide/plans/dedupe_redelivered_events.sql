-- Earliest delivery and number of deliveries per event id.
WITH m AS (
  SELECT * FROM order_events
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY broker_ts) = 1
)
SELECT eventId AS event_id,
       arg_min("partition", (broker_ts, "partition", "offset")) AS "partition",
       arg_min("offset", (broker_ts, "partition", "offset")) AS "offset",
       COUNT(*) AS deliveries
FROM m WHERE eventId IS NOT NULL
GROUP BY eventId
