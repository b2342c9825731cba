-- Raw products that have an id, with names trimmed.
SELECT * REPLACE (trim(product_name, ' ') AS product_name, trim(supplier, ' ') AS supplier)
FROM raw_products
WHERE product_id IS NOT NULL
