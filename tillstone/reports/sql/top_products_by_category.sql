SELECT
    order_month, category,
    (row_number() OVER (
        PARTITION BY order_month, category ORDER BY sum(amount) DESC, product_id
    ))::INT AS sales_rank,
    product_id, product_name, count(*) AS order_count, sum(units)::BIGINT AS units,
    sum(amount)::DOUBLE AS revenue
FROM sales
JOIN current_products USING (product_id)
WHERE order_date IS NOT NULL
GROUP BY order_month, category, product_id, product_name
QUALIFY sales_rank <= 10
