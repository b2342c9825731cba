WITH stays AS (
    SELECT order_id, batch_id, status, processed_at::DATE AS since
    FROM order_versions
    WHERE status IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY batch_id)
),
moves AS (
    SELECT order_id, lag(status) OVER history AS from_status, status AS to_status,
           since - lag(since) OVER history AS days
    FROM stays
    WINDOW history AS (PARTITION BY order_id ORDER BY batch_id)
)
SELECT
    from_status, to_status, count(*) AS move_count, count(DISTINCT order_id) AS order_count,
    avg(days) AS avg_days, max(days)::INT AS max_days
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
