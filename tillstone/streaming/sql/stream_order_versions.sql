SELECT DISTINCT
    md5(order_id) AS order_key, md5(c.customer_id) AS customer_key,
    md5(p.product_id) AS product_key, o.* EXCLUDE (batch_id, processed_at)
FROM cleaned_orders o
LEFT JOIN raw_customers c USING (customer_id)
LEFT JOIN raw_products p USING (product_id)
