SELECT
    column_name, spelling, count(*) AS row_count,
    first(spelling) OVER (
        PARTITION BY column_name, lower(trim(regexp_replace(spelling, '[\t \xA0]+', ' ', 'g'), ' '))
        ORDER BY count(*) DESC, spelling
    ) AS usual_spelling
FROM (
    SELECT 'city' AS column_name, city AS spelling FROM raw_customers
    UNION ALL SELECT 'category', category FROM raw_products
    UNION ALL SELECT 'supplier', supplier FROM raw_products
    UNION ALL SELECT 'payment_method', payment_method FROM raw_orders
    UNION ALL SELECT 'shipping_city', shipping_city FROM raw_orders
)
WHERE spelling IS NOT NULL
GROUP BY column_name, spelling
QUALIFY spelling <> usual_spelling
