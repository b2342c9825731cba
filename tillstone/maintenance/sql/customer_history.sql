WITH per_batch AS (
    SELECT *
    FROM (FROM raw_customers UNION ALL FROM cleaned_customers)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, batch_id
        ORDER BY first_name DESC, last_name DESC, email DESC, phone_number DESC, city DESC
    ) = 1
),
openers AS (
    SELECT *
    FROM (SELECT * REPLACE (lower(trim(email, ' ')) AS email) FROM per_batch)
    QUALIFY [email, phone_number, city] IS DISTINCT FROM
        lag([email, phone_number, city]) OVER (PARTITION BY customer_id ORDER BY batch_id)
)
SELECT
    customer_id, (row_number() OVER history)::INT AS version_no,
    md5(customer_id || '-' || batch_id) AS version_key, email, phone_number, city,
    batch_id AS valid_from_batch, lead(batch_id) OVER history AS valid_to_batch,
    valid_to_batch IS NULL AS is_current
FROM openers
WINDOW history AS (PARTITION BY customer_id ORDER BY batch_id)
