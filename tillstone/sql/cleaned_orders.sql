-- Bronze orders that have both ids, with empty text as null, dates read and statuses tidied.
SELECT
    order_id,
    customer_id,
    nullif(product_id, '') AS product_id,
    CASE WHEN regexp_matches(order_date, '0000') THEN NULL
         WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}')
         THEN try_strptime(order_date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(order_date, '\d{1,2}/\d{1,2}/\d{4}')
         THEN try_strptime(order_date, '%m/%d/%Y')::DATE
    END AS order_date,
    quantity,
    unit_price,
    total_amount,
    lower(trim(nullif(status, ''), ' ')) AS status,
    nullif(payment_method, '') AS payment_method,
    nullif(shipping_city, '') AS shipping_city,
    batch_id,
    TIMESTAMP '2025-03-01 12:00:00' AS processed_at
FROM bronze_orders
WHERE order_id <> '' AND customer_id <> ''
