-- Messages of the three stream-app output topics, once each.
SELECT topic, "partition", "offset", "timestamp", "key", "value", headers
FROM topic_messages
WHERE topic IN ('orders-transformed', 'customer-order-totals', 'orders-windowed-count')
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1
