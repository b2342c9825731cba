SELECT
    batch_id,
    CASE WHEN days IS NULL THEN 'undated'
         WHEN days < 0 THEN 'dated_ahead'
         WHEN days <= 7 THEN 'within_week'
         WHEN days <= 31 THEN 'within_month'
         WHEN days <= 92 THEN 'within_quarter'
         ELSE 'later'
    END AS delay,
    count(*) AS order_count,
    max(days)::INT AS max_days
FROM (
    SELECT batch_id, processed_at::DATE - order_date AS days
    FROM staged_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY batch_id, processed_at, order_date NULLS FIRST
    ) = 1
)
GROUP BY ALL
