SELECT
    b.batch_id,
    if(is_complete, 'loaded', 'incomplete') AS outcome,
    sum(if(entity = 'customers', row_count, 0))::BIGINT AS customer_rows,
    sum(if(entity = 'products', row_count, 0))::BIGINT AS product_rows,
    sum(if(entity = 'orders', row_count, 0))::BIGINT AS order_rows
FROM landed_batches b
LEFT JOIN cleaned_sizes s ON s.batch_id = b.batch_id AND is_complete
GROUP BY ALL
