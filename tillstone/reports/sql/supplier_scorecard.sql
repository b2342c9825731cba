WITH demand AS (
    SELECT product_id, count(*) AS orders, count(*) FILTER (status = 'cancelled') AS cancelled,
           sum(amount) FILTER (status IS DISTINCT FROM 'cancelled') AS amount
    FROM current_orders
    GROUP BY product_id
)
SELECT
    supplier,
    count(*) AS product_count,
    count(*) FILTER (stock_quantity <= 0) AS out_of_stock,
    coalesce(
        sum(try_cast(price::VARCHAR AS DECIMAL(38, 10)) * stock_quantity)
            FILTER (price > 0 AND stock_quantity > 0),
        0
    )::VARCHAR::DOUBLE AS stock_value,
    coalesce(sum(orders), 0)::BIGINT AS order_count,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    sum(cancelled) / sum(orders) AS cancel_rate
FROM current_products
LEFT JOIN demand USING (product_id)
GROUP BY supplier
