SELECT column_name, text, lower(trim(text, ' ')) AS tidied, count(*) AS row_count
FROM (
    SELECT 'email' AS column_name, email AS text FROM raw_customers
    UNION ALL SELECT 'status', status FROM raw_orders
)
WHERE tidied <> text
GROUP BY ALL
