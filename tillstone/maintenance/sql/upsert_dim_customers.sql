-- Only batches newer than a customer's stored row can change it. Of those, the last one that
-- differs from the row before it is the one that stays.
WITH offered AS (
    SELECT * FROM current_customers
    UNION ALL
    SELECT * REPLACE (
        trim(first_name, ' ') AS first_name,
        trim(last_name, ' ') AS last_name,
        lower(trim(email, ' ')) AS email
    )
    FROM landed_customers l
    WHERE NOT EXISTS (
        FROM current_customers c WHERE c.customer_id = l.customer_id AND c.batch_id >= l.batch_id
    )
),
changes AS (
    SELECT *
    FROM (
        SELECT *, (first_name, last_name, email, phone_number, city, signup_date, last_login_date)
            AS details
        FROM offered
    )
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY customer_id ORDER BY batch_id)
)
SELECT
    md5(customer_id) AS customer_key,
    * EXCLUDE (batch_id, processed_at, details),
    coalesce(
        (SELECT min(batch_id) FROM raw_customers r WHERE r.customer_id = changes.customer_id),
        min(batch_id) OVER (PARTITION BY customer_id)
    ) AS created_batch,
    batch_id AS updated_batch
FROM changes
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY customer_id)
