SELECT *
FROM (
    SELECT 'customers' AS entity, * FROM bronze_customers
    UNION ALL BY NAME SELECT 'products' AS entity, * FROM bronze_products
    UNION ALL BY NAME SELECT 'orders' AS entity, * FROM bronze_orders
)
WHERE batch_id = (SELECT max(batch_id) FROM bronze_orders)
