-- The version that counts of each customer, staged after it is chosen.
SELECT * REPLACE (
    trim(first_name, ' ') AS first_name,
    trim(last_name, ' ') AS last_name,
    lower(trim(email, ' ')) AS email
)
FROM (
    SELECT * FROM raw_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY batch_id DESC, first_name DESC, last_name DESC, email DESC, phone_number DESC,
            city DESC, signup_date DESC, last_login_date DESC, processed_at DESC
    ) = 1
)
