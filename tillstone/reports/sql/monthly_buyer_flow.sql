WITH months AS (
    SELECT order_month, sum(amount) AS spent,
           lag(order_month) OVER (PARTITION BY customer_id ORDER BY order_month) AS last_month
    FROM sales
    WHERE order_date IS NOT NULL
    GROUP BY customer_id, order_month
)
SELECT
    order_month,
    CASE WHEN last_month IS NULL THEN 'new'
         WHEN date_diff('month', last_month, order_month) = 1 THEN 'retained'
         ELSE 'won_back'
    END AS buyer_kind,
    count(*) AS buyers,
    sum(spent)::DOUBLE AS revenue
FROM months
GROUP BY ALL
