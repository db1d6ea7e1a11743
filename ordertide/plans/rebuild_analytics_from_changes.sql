WITH changes AS (
  SELECT DISTINCT seq, changed_at, event_type, customer_id, amount FROM order_changes WHERE customer_id IS NOT NULL
), events AS (
  SELECT seq, changed_at, customer_id, event_type = 'OrderPaid' AS is_payment,
    CASE WHEN event_type = 'OrderPaid' THEN coalesce(round(CAST(amount AS DECIMAL(24, 6)), 2), 0) ELSE 0 END AS amount
  FROM changes
), payments AS (
  SELECT seq, customer_id,
    max(changed_at) OVER arrived AS e,
    sum(amount) OVER arrived AS total
  FROM events WHERE is_payment
  WINDOW arrived AS (PARTITION BY customer_id ORDER BY seq ROWS UNBOUNDED PRECEDING)
), left_window AS (
  SELECT customer_id, e, max_by(total, seq) AS total FROM payments GROUP BY customer_id, e
), windows AS (
  SELECT p.customer_id, CAST(trunc(p.total - coalesce(b.total, 0)) AS DECIMAL(38, 2)) AS amount
  FROM payments p ASOF LEFT JOIN left_window b ON p.customer_id = b.customer_id AND p.e - INTERVAL 60 SECOND >= b.e
), stored AS (
  SELECT 'orders_raw' AS table_name, customer_id, amount FROM events
  UNION ALL SELECT 'customer_totals', customer_id, total FROM payments
  UNION ALL SELECT 'order_windows', customer_id, amount FROM windows WHERE amount BETWEEN 0 AND 2147483647
  UNION ALL
  SELECT 'top_customers_daily', customer_id, sum(amount) FROM events GROUP BY customer_id, CAST(changed_at AS DATE)
)
SELECT table_name, customer_id, count(*) AS stored_rows, CAST(sum(amount) AS DOUBLE) AS amount
FROM stored GROUP BY table_name, customer_id
