SELECT
    batch_id,
    min(dropped_at) FILTER (entity = 'customers') AS customers_at,
    min(dropped_at) FILTER (entity = 'products') AS products_at,
    min(dropped_at) FILTER (entity = 'orders') AS orders_at,
    count(DISTINCT entity) = 3 AS is_ready,
    if(is_ready, greatest(customers_at, products_at, orders_at), NULL) AS ready_at,
    count(*) AS line_count
FROM feed_lines
GROUP BY batch_id
