-- The dropped lines of the three feeds, split into unquoted fields, beside their feed's columns.
SELECT
    *,
    strftime(dropped_at, '%Y-%m-%d_%H-%M') AS batch_id,
    line_no <> 1 AND trim(line_text, ' ') <> '' AS is_record,
    list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
FROM dropped_lines
JOIN (VALUES
    ('customers', ['customer_id', 'first_name', 'last_name', 'email', 'phone_number', 'city',
                   'signup_date', 'last_login_date']),
    ('products', ['product_id', 'product_name', 'category', 'price', 'stock_quantity', 'supplier']),
    ('orders', ['order_id', 'customer_id', 'product_id', 'order_date', 'quantity', 'unit_price',
                'total_amount', 'status', 'payment_method', 'shipping_city'])
) feeds (entity, expected) USING (entity)
