WITH bought AS (
    SELECT customer_id, count(*) AS sold, sum(amount) AS spent,
           min(order_date) AS first_sale_date, max(order_date) AS last_sale_date
    FROM sales
    GROUP BY customer_id
),
favourites AS (
    SELECT customer_id, category
    FROM sales
    JOIN current_products USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1
)
SELECT
    customer_id, coalesce(placed, 0) AS order_count, coalesce(sold, 0) AS sale_count,
    coalesce(spent, 0)::DOUBLE AS revenue, first_sale_date, last_sale_date,
    (first_sale_date - signup_date)::INT AS days_to_first_sale, category AS favourite_category
FROM current_customers
LEFT JOIN (SELECT customer_id, count(*) AS placed FROM current_orders GROUP BY ALL)
    USING (customer_id)
LEFT JOIN bought USING (customer_id)
LEFT JOIN favourites USING (customer_id)
