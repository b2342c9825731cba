WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, customer_id IS NULL
        ORDER BY batch_id DESC, customer_id DESC, product_id DESC, order_date DESC,
            quantity DESC, unit_price DESC, total_amount DESC, status DESC, payment_method DESC,
            shipping_city DESC, processed_at DESC
    ) AS place
    FROM raw_orders
)
SELECT
    * EXCLUDE (place),
    CASE WHEN order_id IS NULL THEN 'missing_order_id'
         WHEN customer_id IS NULL THEN 'missing_customer_id'
         WHEN place > 1 THEN 'superseded'
         WHEN NOT EXISTS (FROM raw_customers c WHERE c.customer_id = o.customer_id)
         THEN 'unknown_customer'
         WHEN NOT EXISTS (FROM raw_products p WHERE p.product_id = o.product_id)
         THEN 'unknown_product'
         WHEN total_amount IS NULL THEN 'missing_amount'
    END AS reason
FROM ranked o
WHERE reason IS NOT NULL
