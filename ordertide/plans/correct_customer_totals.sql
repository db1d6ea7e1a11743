WITH payments AS (
  SELECT DISTINCT "partition", "offset", broker_ts, eventId, payload.customerId AS customer_id, payload.amount AS amount
  FROM order_events
  WHERE eventType = 'OrderPaid' AND payload.customerId IS NOT NULL AND payload.amount IS NOT NULL
), marked AS (
  SELECT *, eventId IS NOT NULL
    AND row_number() OVER (PARTITION BY eventId ORDER BY broker_ts, "partition", "offset") > 1 AS again
  FROM payments
)
SELECT
  customer_id,
  CAST(sum(CAST(amount AS DECIMAL(24, 6))) AS DOUBLE) AS published_total,
  CAST(coalesce(sum(CAST(amount AS DECIMAL(24, 6))) FILTER (NOT again), 0) AS DOUBLE) AS corrected_total,
  count(*) FILTER (again) AS repeats,
  'RUB' AS currency
FROM marked GROUP BY customer_id HAVING count(*) FILTER (again) > 0
