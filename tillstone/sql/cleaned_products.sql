-- Bronze products that have an id, with empty text as null and prices read.
SELECT
    product_id,
    nullif(product_name, '') AS product_name,
    nullif(category, '') AS category,
    CASE WHEN regexp_full_match(translate(price, '₹,', ''),
                                ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity) *')
         THEN try_cast(translate(price, '₹, ', '') AS DOUBLE)
    END AS price,
    stock_quantity,
    nullif(supplier, '') AS supplier,
    batch_id,
    TIMESTAMP '2025-03-01 12:00:00' AS processed_at
FROM bronze_products
WHERE product_id <> ''
