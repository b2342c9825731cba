WITH cells AS (
    SELECT batch_id, 'dim_customers' AS model,
           unnest(['customer_key', 'customer_id', 'email']) AS column_name,
           unnest([md5(customer_id), customer_id, email]) AS cell
    FROM cleaned_customers
    UNION ALL
    SELECT batch_id, 'dim_products',
           unnest(['product_key', 'product_id']), unnest([md5(product_id), product_id])
    FROM cleaned_products
    UNION ALL
    SELECT o.batch_id, 'fact_orders',
           unnest(['order_key', 'customer_key', 'product_key', 'total_amount']),
           unnest([md5(o.order_id), md5(c.customer_id), md5(p.product_id), o.total_amount::VARCHAR])
    FROM cleaned_orders o
    LEFT JOIN cleaned_customers c USING (batch_id, customer_id)
    LEFT JOIN cleaned_products p USING (batch_id, product_id)
),
counted AS (
    SELECT batch_id, model, column_name, cell, count(*) AS holders,
           count(*) OVER (PARTITION BY batch_id, column_name, cell) AS models
    FROM cells
    GROUP BY batch_id, model, column_name, cell
),
results AS (
    SELECT
        batch_id, model, column_name, check_name,
        coalesce(sum(holders), 0)::BIGINT AS model_rows,
        coalesce(sum(CASE
            WHEN check_name = 'not_null' AND cell IS NULL THEN holders
            WHEN check_name = 'unique' AND cell IS NOT NULL AND holders > 1 THEN 1
            WHEN check_name = 'relationships' AND cell IS NOT NULL AND models = 1 THEN holders
        END), 0)::BIGINT AS failures
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT batch_id) FROM bronze_orders)) AS batch_id
        FROM declared_checks
    )
    LEFT JOIN counted USING (batch_id, model, column_name)
    GROUP BY ALL
)
SELECT
    *, failures = 0 AS passed,
    lag(failures) OVER (
        PARTITION BY model, column_name, check_name ORDER BY batch_id
    ) AS previous_failures
FROM results
