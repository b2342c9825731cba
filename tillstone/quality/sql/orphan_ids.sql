WITH named AS (
    SELECT unnest(['customers', 'products']) AS dimension,
           unnest([customer_id, product_id]) AS id, amount, batch_id
    FROM current_orders
),
known AS (
    SELECT 'customers' AS dimension, customer_id AS id FROM raw_customers
    UNION SELECT 'products', product_id FROM raw_products
)
SELECT
    dimension, id AS missing_id, count(*) AS order_count, sum(amount)::DOUBLE AS amount,
    min(batch_id) AS first_batch, max(batch_id) AS last_batch,
    (SELECT min(k.id) FROM known k
     WHERE k.dimension = named.dimension
       AND upper(trim(k.id, ' ')) = upper(trim(named.id, ' '))) AS likely_id
FROM named
ANTI JOIN known USING (dimension, id)
WHERE id IS NOT NULL
GROUP BY dimension, id
