WITH models AS (
    SELECT unnest(['stg_customers', 'dim_customers']) AS model,
           count(*) AS row_count, count(DISTINCT customer_id) AS distinct_ids
    FROM staged_customers
    UNION ALL
    SELECT unnest(['stg_products', 'dim_products']), count(*), count(DISTINCT product_id)
    FROM staged_products
    UNION ALL SELECT 'stg_orders', count(*), count(DISTINCT order_id) FROM staged_orders
    UNION ALL SELECT 'fact_orders', count(*), count(DISTINCT order_id) FROM order_fact
)
SELECT
    model, if(model LIKE 'stg%', 'view', 'table') AS "materialized", row_count, distinct_ids,
    count(passed)::INT AS checks_run, (count(*) FILTER (NOT passed))::INT AS checks_failed
FROM models
LEFT JOIN check_results USING (model)
GROUP BY ALL
