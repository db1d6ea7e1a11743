-- Stored raw rows with 2025-02-10 <= ts < 2025-04-05 (ts at milliseconds).
WITH m AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:\d{2})?)?')
                 THEN TRY_CAST(regexp_replace("timestamp", '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS et
  FROM order_events
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY broker_ts) = 1
), r AS (
  SELECT "partition", "offset", payload.customerId AS customer_id, payload.orderId AS order_id,
         eventType AS event_type, payload.amount AS amount, date_trunc('millisecond', et) AS ts
  FROM m WHERE payload IS NOT NULL AND et IS NOT NULL
)
SELECT * FROM r WHERE ts >= TIMESTAMP '2025-02-10 00:00:00' AND ts < TIMESTAMP '2025-04-05 00:00:00'
