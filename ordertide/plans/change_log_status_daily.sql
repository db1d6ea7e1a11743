-- Daily status rollup of the accepted changes (customer present).
WITH c AS (
  SELECT * FROM order_changes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY changed_at) = 1
)
SELECT CAST(changed_at AS DATE) AS day,
       CASE event_type WHEN 'OrderCreated' THEN 'created' WHEN 'OrderPaid' THEN 'paid'
                       WHEN 'OrderCancelled' THEN 'cancelled' ELSE 'unknown' END AS status,
       'RUB' AS currency,
       COUNT(*) AS orders_count,
       CAST(SUM(CASE WHEN event_type = 'OrderPaid' THEN COALESCE(round(CAST(amount AS DECIMAL(24,6)), 2), 0) ELSE 0 END) AS DOUBLE) AS total_amount,
       CAST(SUM(CASE WHEN event_type = 'OrderPaid' THEN COALESCE(round(CAST(amount AS DECIMAL(24,6)), 2), 0) ELSE 0 END) AS DOUBLE) / COUNT(*) AS avg_amount
FROM c WHERE customer_id IS NOT NULL
GROUP BY 1, 2, 3
