SELECT
    order_id,
    if(lag(batch_id) OVER history IS NULL, 'deleted', 'restored') AS outcome,
    status AS withdrawn_status,
    total_amount AS withdrawn_amount,
    lag(batch_id) OVER history AS restored_batch,
    lag(status) OVER history AS restored_status,
    lag(total_amount) OVER history AS restored_amount
FROM order_versions
WINDOW history AS (PARTITION BY order_id ORDER BY batch_id)
QUALIFY batch_id = (SELECT max(batch_id) FROM raw_orders)
