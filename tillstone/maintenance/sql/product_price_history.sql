WITH per_batch AS (
    SELECT *
    FROM (FROM raw_products UNION ALL FROM cleaned_products)
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, batch_id ORDER BY product_name DESC, category DESC, price DESC
    ) = 1
),
openers AS (
    SELECT *
    FROM per_batch
    QUALIFY [price] IS DISTINCT FROM lag([price]) OVER (PARTITION BY product_id ORDER BY batch_id)
)
SELECT
    product_id, (row_number() OVER history)::INT AS version_no,
    md5(product_id || '-' || batch_id) AS version_key, price,
    batch_id AS valid_from_batch, lead(batch_id) OVER history AS valid_to_batch,
    valid_to_batch IS NULL AS is_current
FROM openers
WINDOW history AS (PARTITION BY product_id ORDER BY batch_id)
