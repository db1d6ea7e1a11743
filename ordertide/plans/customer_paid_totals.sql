-- Final paid total per customer: unique messages, exact OrderPaid, complete payments.
WITH m AS (
  SELECT * FROM order_events
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY broker_ts) = 1
)
SELECT payload.customerId AS customer_id,
       CAST(SUM(CAST(payload.amount AS DECIMAL(24,6))) AS DOUBLE) AS total_amount,
       'RUB' AS currency,
       COUNT(*) AS payments
FROM m
WHERE eventType = 'OrderPaid' AND payload IS NOT NULL
  AND payload.customerId IS NOT NULL AND payload.amount IS NOT NULL
GROUP BY payload.customerId
