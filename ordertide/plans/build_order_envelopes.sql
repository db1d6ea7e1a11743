-- Envelope per change; eventId is an MD5 name-based UUID of 'order-change' and seq.
WITH c AS (
  SELECT * FROM order_changes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY changed_at) = 1
), h AS (SELECT *, md5('order-change' || chr(31) || CAST(seq AS VARCHAR)) AS hx FROM c)
SELECT seq,
       substr(hx, 1, 8) || '-' || substr(hx, 9, 4) || '-3' || substr(hx, 14, 3) || '-'
         || lower(printf('%x', (CAST(('0x' || substr(hx, 17, 1)) AS INTEGER) & 3) + 8)) || substr(hx, 18, 3)
         || '-' || substr(hx, 21, 12) AS eventId,
       event_type AS eventType, order_id AS entityId,
       strftime(changed_at, '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN microsecond(changed_at) % 1000000 <> 0
                 THEN '.' || lpad(CAST(microsecond(changed_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END AS "timestamp",
       'order-service' AS source, '1.0' AS version, order_id AS orderId, customer_id AS customerId,
       CASE WHEN event_type = 'OrderPaid' THEN COALESCE(CAST(round(CAST(amount AS DECIMAL(24,6)), 2) AS DOUBLE), 0.0) ELSE 0.0 END AS amount,
       'RUB' AS currency,
       CASE event_type WHEN 'OrderCreated' THEN 'created' WHEN 'OrderPaid' THEN 'paid'
                       WHEN 'OrderCancelled' THEN 'cancelled' ELSE 'unknown' END AS status
FROM h
