WITH members AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM current_customers
)
SELECT
    cohort_month, date_diff('month', cohort_month, order_month)::INT AS month_offset, cohort_size,
    count(DISTINCT customer_id) AS buyers, buyers / cohort_size AS retention,
    sum(amount)::DOUBLE AS revenue
FROM sales
JOIN members USING (customer_id)
WHERE order_month >= cohort_month
GROUP BY cohort_month, order_month, cohort_size
