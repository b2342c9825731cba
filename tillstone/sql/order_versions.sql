-- The version that counts of each order in each batch, with its amount in exact money.
SELECT
    * REPLACE (lower(trim(status, ' ')) AS status),
    coalesce(try_cast(total_amount::VARCHAR AS DECIMAL(38, 2)), 0) AS amount
FROM (
    SELECT * FROM raw_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, batch_id
        ORDER BY customer_id DESC, product_id DESC, order_date DESC,
            quantity DESC, unit_price DESC, total_amount DESC, status DESC, payment_method DESC,
            shipping_city DESC, processed_at DESC
    ) = 1
)
