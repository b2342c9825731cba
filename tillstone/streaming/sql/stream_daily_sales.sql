SELECT
    order_date, category, count(*) AS order_count, sum(coalesce(quantity, 0))::BIGINT AS units,
    sum(coalesce(try_cast(total_amount::VARCHAR AS DECIMAL(38, 2)), 0))::DOUBLE AS revenue
FROM newest_landed_orders
LEFT JOIN current_products USING (product_id)
WHERE status IS DISTINCT FROM 'cancelled'
GROUP BY ALL
