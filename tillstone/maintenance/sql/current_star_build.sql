SELECT
    md5(o.order_id) AS order_key, o.order_id, md5(c.customer_id) AS customer_key,
    md5(p.product_id) AS product_key, o.order_date, o.quantity, o.unit_price, o.total_amount,
    o.status, o.payment_method, o.shipping_city, o.batch_id, o.processed_at,
    c.email, c.city AS customer_city, p.product_name, p.category, p.supplier
FROM current_orders o
LEFT JOIN current_customers c USING (customer_id)
LEFT JOIN current_products p USING (product_id)
