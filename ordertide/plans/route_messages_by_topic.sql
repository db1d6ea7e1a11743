-- Target table by exact topic name; any other topic is a dead letter.
SELECT topic, "partition", "offset",
       CASE topic WHEN 'orders-transformed' THEN 'orders_raw'
                  WHEN 'customer-order-totals' THEN 'customer_totals'
                  WHEN 'orders-windowed-count' THEN 'order_windows' ELSE 'dead_letter' END AS target,
       CASE WHEN topic IN ('orders-transformed', 'customer-order-totals', 'orders-windowed-count') THEN NULL
            ELSE 'unknown topic ' || topic END AS error
FROM topic_messages
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1
