WITH extracts AS (
    SELECT 'customers' AS entity, batch_id, customer_id AS record_id,
           ['first_name', 'last_name', 'email', 'phone_number', 'city', 'signup_date',
            'last_login_date'] AS names,
           [first_name, last_name, email, phone_number, city, signup_date::VARCHAR,
            last_login_date::VARCHAR] AS cells
    FROM landed_customers
    UNION ALL
    SELECT 'products', batch_id, product_id,
           ['product_name', 'category', 'price', 'stock_quantity', 'supplier'],
           [product_name, category, if(price = 0, '0', price::VARCHAR), stock_quantity::VARCHAR,
            supplier]
    FROM landed_products
),
steps AS (
    SELECT entity, batch_id,
           lag(batch_id) OVER (PARTITION BY entity ORDER BY batch_id) AS previous_batch
    FROM extracts
    GROUP BY entity, batch_id
    QUALIFY previous_batch IS NOT NULL
),
later AS (SELECT * FROM steps JOIN extracts USING (entity, batch_id)),
earlier AS (
    SELECT steps.*, record_id, cells
    FROM steps
    JOIN extracts e ON e.entity = steps.entity AND e.batch_id = previous_batch
)
SELECT
    entity, batch_id, record_id, previous_batch,
    CASE WHEN earlier.cells IS NULL THEN 'added'
         WHEN later.cells IS NULL THEN 'removed'
         ELSE 'changed'
    END AS change_type,
    if(change_type = 'changed', array_to_string(list_filter(
        names, lambda name, place: later.cells[place] IS DISTINCT FROM earlier.cells[place]
    ), ','), NULL) AS changed_columns
FROM later
FULL JOIN earlier USING (entity, batch_id, previous_batch, record_id)
WHERE later.cells IS DISTINCT FROM earlier.cells
