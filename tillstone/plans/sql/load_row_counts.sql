SELECT * FROM (VALUES
    ('customers', (SELECT count(*) FROM raw_customers)),
    ('products', (SELECT count(*) FROM raw_products)),
    ('orders', (SELECT count(*) FROM raw_orders))
) counts (table_name, row_count)
