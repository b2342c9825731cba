WITH stored AS (
    SELECT 'silver' AS layer, * EXCLUDE (processed_at) FROM cleaned_customers
    UNION ALL SELECT 'raw', * EXCLUDE (processed_at) FROM raw_customers
    UNION ALL SELECT 'mart', * EXCLUDE (processed_at) REPLACE (NULL AS batch_id) FROM staged_customers
), judged AS (
    SELECT *, customer_id IS NOT NULL AND EXISTS (SELECT * FROM bronze_customers) AND NOT EXISTS (
        SELECT * FROM bronze_customers newest
        WHERE newest.customer_id = stored.customer_id
          AND newest.batch_id = (SELECT max(batch_id) FROM bronze_customers)
    ) AS is_closed
    FROM stored
)
SELECT * EXCLUDE (is_closed) REPLACE (
    if(is_closed, 'erased', first_name) AS first_name,
    if(is_closed, 'erased', last_name) AS last_name,
    if(is_closed, 'erased', email) AS email,
    if(is_closed, 'erased', phone_number) AS phone_number
)
FROM judged
