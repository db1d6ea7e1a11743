-- Stored orders whose status is exactly 'created'.
SELECT order_id, customer_id FROM order_store WHERE status = 'created'
