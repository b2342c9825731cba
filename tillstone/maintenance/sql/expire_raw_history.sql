SELECT
    entity, order_id, customer_id, product_id, first_name, last_name, email, phone_number, city,
    signup_date, last_login_date, product_name, category, price, stock_quantity, supplier,
    order_date, quantity, unit_price, total_amount, status, payment_method, shipping_city,
    batch_id, processed_at
FROM (
    SELECT 'customers' AS entity, customer_id AS id, * FROM raw_customers
    UNION ALL BY NAME SELECT 'products' AS entity, product_id AS id, * FROM raw_products
    UNION ALL BY NAME
    SELECT 'orders' AS entity, if(customer_id IS NULL, NULL, order_id) AS id, * FROM raw_orders
)
WHERE batch_id < '2024-10-01_00-00'
QUALIFY id IS NULL OR row_number() OVER (
    PARTITION BY entity, id
    ORDER BY batch_id DESC, customer_id DESC, product_id DESC, first_name DESC, last_name DESC,
        email DESC, phone_number DESC, city DESC, signup_date DESC, last_login_date DESC,
        product_name DESC, category DESC, price DESC, stock_quantity DESC, supplier DESC,
        order_date DESC, quantity DESC, unit_price DESC, total_amount DESC, status DESC,
        payment_method DESC, shipping_city DESC, processed_at DESC
) > 1
