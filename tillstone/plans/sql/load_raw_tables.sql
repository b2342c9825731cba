WITH held AS (
    SELECT 'customers' AS entity, batch_id, count(*) AS row_count FROM raw_customers GROUP BY ALL
    UNION ALL SELECT 'products', batch_id, count(*) FROM raw_products GROUP BY ALL
    UNION ALL SELECT 'orders', batch_id, count(*) FROM raw_orders GROUP BY ALL
),
loaded AS (
    SELECT *, 0 AS added FROM held
    UNION ALL SELECT *, row_count FROM cleaned_sizes ANTI JOIN held USING (entity, batch_id)
)
SELECT
    entity AS table_name,
    coalesce(sum(row_count), 0)::BIGINT AS row_count,
    count(batch_id) AS batch_count,
    coalesce(sum(added), 0)::BIGINT AS rows_added
FROM unnest(['customers', 'products', 'orders']) feeds (entity)
LEFT JOIN loaded USING (entity)
GROUP BY entity
