-- The sales as they stood with each batch, less the sales as they stood without it.
WITH standings AS (
    SELECT b.batch_id, sign, date_trunc('month', order_date)::DATE AS order_month, status, amount
    FROM (SELECT DISTINCT batch_id, unnest([1, -1]) AS sign FROM raw_orders) b
    JOIN order_versions v ON v.batch_id < b.batch_id OR (v.batch_id = b.batch_id AND sign = 1)
    QUALIFY v.batch_id = max(v.batch_id) OVER (PARTITION BY b.batch_id, sign, order_id)
)
SELECT
    batch_id, order_month, sum(sign)::BIGINT AS order_change,
    sum(sign * amount)::DOUBLE AS revenue_change,
    batch_id > min(batch_id) OVER (PARTITION BY order_month) AS is_restatement
FROM standings
WHERE status IS DISTINCT FROM 'cancelled'
GROUP BY batch_id, order_month
HAVING order_change <> 0 OR revenue_change <> 0
