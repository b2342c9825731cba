SELECT
    md5(o.order_id) AS order_key, o.order_id, md5(c.customer_id) AS customer_key,
    md5(p.product_id) AS product_key, o.order_date, o.quantity, o.unit_price, o.total_amount,
    o.status, o.payment_method, o.shipping_city, o.batch_id, o.processed_at
FROM cleaned_orders o
JOIN landed_batches USING (batch_id)
LEFT JOIN cleaned_customers c USING (batch_id, customer_id)
LEFT JOIN cleaned_products p USING (batch_id, product_id)
WHERE is_complete AND o.batch_id = (SELECT max(batch_id) FROM bronze_orders)
