-- Events, spend and last event time (milliseconds) per (day, customer).
WITH m AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:\d{2})?)?')
                 THEN TRY_CAST(regexp_replace("timestamp", '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS et
  FROM order_events
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY broker_ts) = 1
)
SELECT CAST(et AS DATE) AS day,
       COALESCE(payload.customerId, '') AS customer_id,
       COUNT(*) AS orders_count,
       CAST(SUM(COALESCE(CAST(payload.amount AS DECIMAL(24,6)), 0)) AS DOUBLE) AS total_spent,
       date_trunc('millisecond', MAX(et)) AS last_order
FROM m WHERE et IS NOT NULL
GROUP BY 1, 2
