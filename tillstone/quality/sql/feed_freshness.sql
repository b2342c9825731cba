SELECT
    entity, max(batch_id) AS last_batch, max(loaded_at) AS last_loaded_at,
    date_sub('second', last_loaded_at, TIMESTAMP '2025-03-01 12:00:00') / 3600 AS hours_since,
    date_sub('second', min(loaded_at), last_loaded_at) / 3600 / nullif(count(*) - 1, 0)
        AS usual_gap_hours,
    hours_since > 2 * usual_gap_hours AS is_stale
FROM (
    SELECT 'customers' AS entity, batch_id, max(processed_at) AS loaded_at
    FROM raw_customers GROUP BY ALL
    UNION ALL SELECT 'products', batch_id, max(processed_at) FROM raw_products GROUP BY ALL
    UNION ALL SELECT 'orders', batch_id, max(processed_at) FROM raw_orders GROUP BY ALL
)
GROUP BY entity
