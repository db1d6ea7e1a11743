-- The order table as stored.
SELECT order_id, customer_id, status FROM order_store
