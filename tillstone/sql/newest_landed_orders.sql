-- The version that counts of each order among the cleaned bronze rows.
SELECT * FROM cleaned_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY batch_id DESC, customer_id DESC, product_id DESC, order_date DESC,
        quantity DESC, unit_price DESC, total_amount DESC, status DESC, payment_method DESC,
        shipping_city DESC
) = 1
