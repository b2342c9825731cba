SELECT entity, natural_id, md5(natural_id) AS surrogate_key
FROM (
    SELECT 'customers' AS entity, customer_id AS natural_id FROM raw_customers
    UNION SELECT 'products', product_id FROM raw_products
    UNION SELECT 'orders', order_id FROM raw_orders
)
WHERE natural_id IS NOT NULL
