-- The fact over all raw batches. An id that a dimension repeats multiplies its orders.
SELECT
    md5(o.order_id) AS order_key, o.order_id, md5(c.customer_id) AS customer_key,
    md5(p.product_id) AS product_key, o.order_date, o.quantity, o.unit_price, o.total_amount,
    o.status, o.payment_method, o.shipping_city, o.batch_id, o.processed_at
FROM staged_orders o
LEFT JOIN raw_customers c USING (customer_id)
LEFT JOIN raw_products p USING (product_id)
