SELECT * EXCLUDE (processed_at)
FROM newest_landed_orders
JOIN (
    SELECT order_id, min(batch_id) AS first_batch, count(*) AS deliveries
    FROM cleaned_orders
    GROUP BY order_id
) USING (order_id)
