-- The bronze rows of each batch, feed by feed.
SELECT
    batch_id,
    count(*) FILTER (entity = 'customers') AS customer_rows,
    count(*) FILTER (entity = 'products') AS product_rows,
    count(*) FILTER (entity = 'orders') AS order_rows,
    count(DISTINCT entity)::INT AS feeds_landed,
    count(DISTINCT entity) = 3 AS is_complete
FROM (
    SELECT 'customers' AS entity, batch_id FROM bronze_customers
    UNION ALL SELECT 'products', batch_id FROM bronze_products
    UNION ALL SELECT 'orders', batch_id FROM bronze_orders
)
GROUP BY batch_id
