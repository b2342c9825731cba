WITH RECURSIVE contacts AS (
    SELECT customer_id, email AS contact FROM staged_customers WHERE email LIKE '%@%'
    UNION
    SELECT customer_id, regexp_replace(phone_number, '[^0-9]', '', 'g')
    FROM staged_customers
    WHERE regexp_matches(phone_number, '[1-9]')
),
reach (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM staged_customers
    UNION
    SELECT reach.customer_id, b.customer_id
    FROM reach
    JOIN contacts a ON a.customer_id = reach.other_id
    JOIN contacts b ON b.contact = a.contact
)
SELECT customer_id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY customer_id
