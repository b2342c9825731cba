-- The cleaned rows of each feed and batch.
SELECT 'customers' AS entity, batch_id, count(*) AS row_count FROM cleaned_customers GROUP BY ALL
UNION ALL SELECT 'products', batch_id, count(*) FROM cleaned_products GROUP BY ALL
UNION ALL SELECT 'orders', batch_id, count(*) FROM cleaned_orders GROUP BY ALL
