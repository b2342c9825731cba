-- The version that counts of each cleaned customer in each batch.
SELECT * FROM cleaned_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id, batch_id
    ORDER BY first_name DESC, last_name DESC, email DESC, phone_number DESC,
        city DESC, signup_date DESC, last_login_date DESC
) = 1
