SELECT * FROM batch_completeness WHERE batch_id = (SELECT max(batch_id) FROM bronze_orders)
