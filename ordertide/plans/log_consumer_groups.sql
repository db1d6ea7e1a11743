-- Each of the two groups logs every message once.
WITH m AS (
  SELECT * FROM order_events
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY broker_ts) = 1
), g AS (SELECT * FROM (VALUES ('orders-log-a'), ('orders-log-b')) t("group"))
SELECT g."group", m."partition", m."offset", m.eventType AS event_type, m.entityId AS order_id,
       m.payload.amount AS amount,
       CASE m.eventType WHEN 'OrderPaid' THEN 'paid' WHEN 'OrderCancelled' THEN 'cancelled' ELSE 'created' END AS outcome
FROM m, g
