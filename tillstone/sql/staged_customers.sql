-- Raw customers that have an id, with names and email tidied.
SELECT * REPLACE (
    trim(first_name, ' ') AS first_name,
    trim(last_name, ' ') AS last_name,
    lower(trim(email, ' ')) AS email
)
FROM raw_customers
WHERE customer_id IS NOT NULL
