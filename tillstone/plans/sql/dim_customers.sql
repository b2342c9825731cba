SELECT
    md5(customer_id) AS customer_key, * EXCLUDE (batch_id, processed_at),
    TIMESTAMP '2025-03-01 12:00:00' AS created_at, created_at AS updated_at
FROM staged_customers
