-- Previous message of the same order (lag) or the stored status for the first one.
WITH m AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:\d{2})?)?')
                 THEN TRY_CAST(regexp_replace("timestamp", '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS et
  FROM order_events
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY broker_ts) = 1
), o AS (
  SELECT "partition", "offset", payload.orderId AS order_id, eventType AS event_type,
         lag(CASE eventType WHEN 'OrderCreated' THEN 'created' WHEN 'OrderPaid' THEN 'paid'
                            WHEN 'OrderCancelled' THEN 'cancelled' ELSE 'unknown' END)
           OVER (PARTITION BY payload.orderId ORDER BY et, broker_ts, "partition", "offset") AS prev_status,
         row_number() OVER (PARTITION BY payload.orderId ORDER BY et, broker_ts, "partition", "offset") AS pos
  FROM m WHERE payload IS NOT NULL AND payload.orderId IS NOT NULL AND et IS NOT NULL
)
SELECT o."partition", o."offset", o.order_id, o.event_type,
       CASE WHEN o.pos = 1 THEN lower(trim(s.status)) ELSE o.prev_status END AS prior_status
FROM o LEFT JOIN order_store s ON s.order_id = o.order_id
WHERE o.event_type IN ('OrderPaid', 'OrderCancelled')
  AND (CASE WHEN o.pos = 1 THEN lower(trim(s.status)) ELSE o.prev_status END) IS DISTINCT FROM 'created'
