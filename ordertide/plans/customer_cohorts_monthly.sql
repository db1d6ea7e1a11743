WITH messages AS (
  SELECT DISTINCT "partition", "offset", broker_ts, eventId, eventType, payload.customerId AS customer_id,
    payload.amount AS amount, TRY_CAST(regexp_replace(timestamp, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) AS event_time
  FROM order_events
  WHERE eventType IN ('OrderCreated', 'OrderPaid') AND payload.customerId IS NOT NULL
    AND regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:\d{2})?)?')
), active AS (
  SELECT *, year(event_time) * 100 + month(event_time) AS month FROM messages WHERE event_time IS NOT NULL
  QUALIFY eventId IS NULL OR row_number() OVER (PARTITION BY eventId ORDER BY broker_ts, "partition", "offset") = 1
), placed AS (
  SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM active
), sizes AS (
  SELECT cohort, count(DISTINCT customer_id) AS everyone FROM placed GROUP BY cohort
)
SELECT cohort, month, count(DISTINCT customer_id) AS customers,
  count(DISTINCT customer_id) / any_value(everyone) AS share,
  coalesce(sum(CAST(amount AS DECIMAL(24, 6))) FILTER (eventType = 'OrderPaid'), 0)::DOUBLE AS paid_amount
FROM placed JOIN sizes USING (cohort) GROUP BY cohort, month
