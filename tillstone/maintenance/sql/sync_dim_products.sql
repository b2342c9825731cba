-- A product keeps the values of the last extract that lists it, and is delisted by the next.
WITH last_listed AS (
    SELECT *
    FROM (
        SELECT *, NULL AS listed_in FROM current_products
        UNION ALL
        SELECT * REPLACE (trim(product_name, ' ') AS product_name, trim(supplier, ' ') AS supplier),
               batch_id
        FROM landed_products
    )
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY listed_in DESC) = 1
),
judged AS (
    SELECT *, (SELECT min(b.batch_id) FROM (SELECT DISTINCT batch_id FROM bronze_products) b
               WHERE listed_in IS NULL OR b.batch_id > listed_in) AS delisted_batch
    FROM last_listed
)
SELECT
    md5(product_id) AS product_key, product_id, product_name, category, price, stock_quantity,
    supplier, delisted_batch IS NULL AS is_active, delisted_batch
FROM judged
