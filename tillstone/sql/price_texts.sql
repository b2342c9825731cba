-- Every price text in bronze, with the number that it reads as.
SELECT
    batch_id, 'price' AS column_name, nullif(price, '') AS text,
    CASE WHEN regexp_full_match(translate(price, '₹,', ''),
                                ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity) *')
         THEN try_cast(translate(price, '₹, ', '') AS DOUBLE)
    END AS parsed
FROM bronze_products
