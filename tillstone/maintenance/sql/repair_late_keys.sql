WITH gaps AS (
    SELECT order_id, 'customer_key' AS column_name, customer_id AS natural_id
    FROM current_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT order_id, 'product_key', product_id
    FROM current_orders ANTI JOIN raw_products USING (product_id)
    WHERE product_id IS NOT NULL
),
arrivals AS (
    SELECT 'customer_key' AS column_name, customer_id AS natural_id, batch_id FROM cleaned_customers
    UNION ALL SELECT 'product_key', product_id, batch_id FROM cleaned_products
)
SELECT gaps.*, md5(min(arrivals.natural_id)) AS repaired_key, min(batch_id) AS arrived_batch
FROM gaps
LEFT JOIN arrivals USING (column_name, natural_id)
GROUP BY ALL
