WITH paid AS (
  SELECT DISTINCT "offset", eventId AS event_id, payload.customerId AS customer_id, payload.amount AS amount
  FROM partner_events
  WHERE eventType = 'OrderPaid' AND payload.customerId IS NOT NULL AND payload.amount IS NOT NULL
)
SELECT *, CASE
    WHEN NOT isfinite(amount) THEN 'not_finite'
    WHEN abs(amount) >= 1e18 THEN 'too_large'
    WHEN CAST(printf('%.4f', amount) AS DOUBLE) <> amount THEN 'too_fine'
  END AS reason
FROM paid WHERE reason IS NOT NULL
