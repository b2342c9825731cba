WITH merged AS (
    SELECT *
    FROM (
        SELECT * EXCLUDE (amount), true AS was_stored FROM current_orders
        UNION ALL SELECT *, false FROM newest_landed_orders
    )
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, was_stored DESC) = 1
)
SELECT
    md5(o.order_id) AS order_key, o.order_id, md5(c.customer_id) AS customer_key,
    md5(p.product_id) AS product_key, o.order_date, o.quantity, o.unit_price, o.total_amount,
    o.status, o.payment_method, o.shipping_city, o.batch_id, o.processed_at
FROM merged o
LEFT JOIN (SELECT customer_id FROM raw_customers UNION SELECT customer_id FROM cleaned_customers) c
    USING (customer_id)
LEFT JOIN (SELECT product_id FROM raw_products UNION SELECT product_id FROM cleaned_products) p
    USING (product_id)
