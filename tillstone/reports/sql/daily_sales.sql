WITH days AS (
    SELECT order_date, count(*) AS order_count, count(DISTINCT customer_id) AS buyers,
           sum(units)::BIGINT AS units, sum(amount) AS amount
    FROM sales
    GROUP BY order_date
)
SELECT
    * EXCLUDE (amount), amount::DOUBLE AS revenue, amount::DOUBLE / order_count AS avg_order_value,
    (SELECT sum(e.amount) FROM days e
     WHERE e.order_date BETWEEN d.order_date - 6 AND d.order_date)::DOUBLE AS revenue_7d,
    (SELECT sum(e.amount) FROM days e
     WHERE year(e.order_date) = year(d.order_date)
       AND e.order_date <= d.order_date)::DOUBLE AS revenue_ytd
FROM days d
