SELECT 'customer_key' AS column_name, customer_key AS missing_key, order_id, batch_id
FROM order_fact
WHERE customer_key IS NOT NULL AND customer_key NOT IN (
    SELECT md5(customer_id) FROM cleaned_customers
    WHERE batch_id = (SELECT max(batch_id) FROM bronze_customers)
)
UNION ALL
SELECT 'product_key', product_key, order_id, batch_id
FROM order_fact
WHERE product_key IS NOT NULL AND product_key NOT IN (
    SELECT md5(product_id) FROM cleaned_products
    WHERE batch_id = (SELECT max(batch_id) FROM bronze_products)
)
