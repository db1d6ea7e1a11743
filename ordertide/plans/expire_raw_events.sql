-- Rows whose event time plus 90 days is later than 2025-07-01 00:00:00.
WITH m AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:\d{2})?)?')
                 THEN TRY_CAST(regexp_replace("timestamp", '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS et
  FROM order_events
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY broker_ts) = 1
)
SELECT "partition", "offset", eventId AS event_id, et AS ts
FROM m WHERE et IS NOT NULL
  AND et + INTERVAL 90 DAY > TIMESTAMP '2025-07-01 00:00:00'
