SELECT * REPLACE (
    nullif(order_id, '') AS order_id,
    nullif(customer_id, '') AS customer_id,
    nullif(product_id, '') AS product_id,
    nullif(order_date, '') AS order_date,
    nullif(status, '') AS status,
    nullif(payment_method, '') AS payment_method,
    nullif(shipping_city, '') AS shipping_city
)
FROM bronze_orders
