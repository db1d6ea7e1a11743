WITH paid AS (
  SELECT DISTINCT "partition", "offset", payload.customerId AS customer_id, payload.amount AS amount
  FROM order_events
  WHERE eventType = 'OrderPaid' AND payload.customerId IS NOT NULL AND payload.amount IS NOT NULL
)
SELECT c_custkey IS NOT NULL AS known, n_name AS nation, c_mktsegment AS segment,
  count(DISTINCT customer_id) AS customers, count(*) AS payments,
  sum(CAST(amount AS DECIMAL(24, 6)))::DOUBLE AS total_amount
FROM paid
LEFT JOIN customer ON customer_id = 'customer-' || c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
GROUP BY ALL
