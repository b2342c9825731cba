-- The version that counts of each product, staged after it is chosen.
SELECT * REPLACE (trim(product_name, ' ') AS product_name, trim(supplier, ' ') AS supplier)
FROM (
    SELECT * FROM raw_products
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY batch_id DESC, product_name DESC, category DESC, price DESC,
            stock_quantity DESC, supplier DESC, processed_at DESC
    ) = 1
)
