-- Every date text in bronze, with the day that it reads as.
SELECT
    batch_id, column_name, nullif(text, '') AS text,
    CASE WHEN regexp_matches(text, '0000') THEN NULL
         WHEN regexp_full_match(text, '\d{4}-\d{2}-\d{2}')
         THEN try_strptime(text, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(text, '\d{1,2}/\d{1,2}/\d{4}')
         THEN try_strptime(text, '%m/%d/%Y')::DATE
    END AS parsed
FROM (
    SELECT batch_id, 'signup_date' AS column_name, signup_date AS text FROM bronze_customers
    UNION ALL SELECT batch_id, 'last_login_date', last_login_date FROM bronze_customers
    UNION ALL SELECT batch_id, 'order_date', order_date FROM bronze_orders
)
