SELECT column_name, text, trim(text, ' ') AS tidied, count(*) AS row_count
FROM (
    SELECT 'first_name' AS column_name, first_name AS text FROM raw_customers
    UNION ALL SELECT 'last_name', last_name FROM raw_customers
    UNION ALL SELECT 'product_name', product_name FROM raw_products
    UNION ALL SELECT 'supplier', supplier FROM raw_products
)
WHERE tidied <> text
GROUP BY ALL
