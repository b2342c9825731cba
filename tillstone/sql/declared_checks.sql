-- The 16 checks on the marts.
SELECT model, column_name, unnest(names) AS check_name
FROM (VALUES
    ('dim_customers', 'customer_key', ['unique', 'not_null']),
    ('dim_customers', 'customer_id', ['unique', 'not_null']),
    ('dim_customers', 'email', ['not_null']),
    ('dim_products', 'product_key', ['unique', 'not_null']),
    ('dim_products', 'product_id', ['unique', 'not_null']),
    ('fact_orders', 'order_key', ['unique', 'not_null']),
    ('fact_orders', 'customer_key', ['not_null', 'relationships']),
    ('fact_orders', 'product_key', ['not_null', 'relationships']),
    ('fact_orders', 'total_amount', ['not_null'])
) columns (model, column_name, names)
