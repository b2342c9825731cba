SELECT entity, batch_id, coalesce(row_count, 0) AS rows_kept, landed - rows_kept AS rows_dropped
FROM (
    SELECT batch_id, unnest(['customers', 'products', 'orders']) AS entity,
           unnest([customer_rows, product_rows, order_rows]) AS landed
    FROM landed_batches
)
LEFT JOIN cleaned_sizes USING (entity, batch_id)
WHERE landed > 0
