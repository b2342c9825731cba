-- The version that counts of each order.
SELECT * FROM order_versions
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY order_id)
