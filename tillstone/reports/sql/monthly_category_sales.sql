WITH months AS (
    SELECT order_month, category, count(*) AS order_count, sum(units)::BIGINT AS units,
           sum(amount) AS amount
    FROM sales
    LEFT JOIN current_products USING (product_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    m.* EXCLUDE (amount),
    m.amount::DOUBLE AS revenue,
    m.amount / nullif(sum(m.amount) OVER (PARTITION BY m.order_month), 0) AS month_share,
    p.amount::DOUBLE AS previous_revenue,
    (m.amount - p.amount) / if(p.amount > 0, p.amount, NULL) AS growth
FROM months m
LEFT JOIN months p
    ON p.order_month = m.order_month - INTERVAL 1 MONTH
    AND p.category IS NOT DISTINCT FROM m.category
