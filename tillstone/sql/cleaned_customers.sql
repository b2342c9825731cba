-- Bronze customers that have an id, with empty text as null and dates read.
SELECT
    customer_id,
    nullif(first_name, '') AS first_name,
    nullif(last_name, '') AS last_name,
    nullif(email, '') AS email,
    nullif(phone_number, '') AS phone_number,
    nullif(city, '') AS city,
    CASE WHEN regexp_matches(signup_date, '0000') THEN NULL
         WHEN regexp_full_match(signup_date, '\d{4}-\d{2}-\d{2}')
         THEN try_strptime(signup_date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(signup_date, '\d{1,2}/\d{1,2}/\d{4}')
         THEN try_strptime(signup_date, '%m/%d/%Y')::DATE
    END AS signup_date,
    CASE WHEN regexp_matches(last_login_date, '0000') THEN NULL
         WHEN regexp_full_match(last_login_date, '\d{4}-\d{2}-\d{2}')
         THEN try_strptime(last_login_date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(last_login_date, '\d{1,2}/\d{1,2}/\d{4}')
         THEN try_strptime(last_login_date, '%m/%d/%Y')::DATE
    END AS last_login_date,
    batch_id,
    TIMESTAMP '2025-03-01 12:00:00' AS processed_at
FROM bronze_customers
WHERE customer_id <> ''
