-- Event time of every message, cut to milliseconds; NULL and invalid when not ISO.
WITH m AS (
  SELECT "partition", "offset",
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:\d{2})?)?')
              THEN date_trunc('millisecond', TRY_CAST(regexp_replace("timestamp", '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP)) END AS ts
  FROM order_events
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY broker_ts) = 1
)
SELECT "partition", "offset", ts, ts IS NOT NULL AS valid FROM m
