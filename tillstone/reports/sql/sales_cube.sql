SELECT
    grouping(order_month, category, city, payment_method)::INT AS rolled_up,
    order_month, category, city AS customer_city, payment_method,
    count(*) AS order_count, count(DISTINCT customer_id) AS buyers, sum(amount)::DOUBLE AS revenue
FROM sales
LEFT JOIN current_customers USING (customer_id)
LEFT JOIN current_products USING (product_id)
GROUP BY CUBE (order_month, category, city, payment_method)
HAVING count(*) > 0
