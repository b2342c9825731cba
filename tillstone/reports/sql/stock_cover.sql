SELECT
    p.product_id, category, stock_quantity,
    sum(if(order_date >= DATE '2024-12-04', units, 0))::BIGINT AS units_28d,
    max(order_date) AS last_sale_date,
    28 * if(stock_quantity < 0, 0, stock_quantity)::DOUBLE / if(units_28d > 0, units_28d, NULL)
        AS days_of_cover
FROM current_products p
LEFT JOIN sales s ON s.product_id = p.product_id AND order_date <= DATE '2024-12-31'
GROUP BY p.product_id, category, stock_quantity
