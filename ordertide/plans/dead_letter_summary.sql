-- Dead letters per reason (first 'error' header), with first/last broker time and distinct keys.
WITH d AS (
  SELECT * FROM topic_messages WHERE topic = 'orders-dlq'
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1
), r AS (
  SELECT d.*, (SELECT decode(h."value") FROM (SELECT unnest(d.headers) AS h) WHERE h."key" = 'error' LIMIT 1) AS reason
  FROM d
)
SELECT reason, COUNT(*) AS messages, MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen,
       COUNT(DISTINCT decode("key")) AS orders
FROM r GROUP BY reason
