-- The version that counts of each cleaned product in each batch.
SELECT * FROM cleaned_products
QUALIFY row_number() OVER (
    PARTITION BY product_id, batch_id
    ORDER BY product_name DESC, category DESC, price DESC, stock_quantity DESC, supplier DESC
) = 1
