-- Each buyer's recency, frequency and revenue on the report day.
SELECT
    customer_id,
    (DATE '2024-12-31' - max(order_date))::INT AS recency_days,
    count(*) AS frequency,
    sum(amount)::DOUBLE AS revenue
FROM sales
WHERE order_date <= DATE '2024-12-31'
GROUP BY customer_id
