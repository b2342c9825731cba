SELECT *, batch_id IS NOT DISTINCT FROM (SELECT max(batch_id) FROM bronze_orders) AS is_latest
FROM landed_batches
