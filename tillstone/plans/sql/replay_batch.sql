SELECT
    unnest(['silver', 'raw']) AS layer, entity, batch_id, row_count,
    if(batch_id = (SELECT min(batch_id) FROM bronze_orders),
       TIMESTAMP '2025-03-02 12:00:00', TIMESTAMP '2025-03-01 12:00:00') AS processed_at
FROM cleaned_sizes
