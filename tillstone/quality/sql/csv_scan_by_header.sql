WITH headers AS (
    SELECT entity, batch_id, file_name, list_transform(
        arg_min(fields, line_id), lambda name: regexp_replace(lower(name), '[^a-z0-9]', '', 'g')
    ) AS names
    FROM feed_lines
    WHERE line_no = 1
    GROUP BY entity, batch_id, file_name
),
records AS (
    SELECT *, map(expected, list_transform(expected, lambda name, place: fields[if(
        list_contains(names, replace(expected[1], '_', '')),
        list_position(names, replace(name, '_', '')),
        place
    )])) AS cells
    FROM feed_lines
    LEFT JOIN headers USING (entity, batch_id, file_name)
    WHERE is_record
)
SELECT
    entity, batch_id, file_name, line_no,
    cells['customer_id'] AS customer_id,
    cells['first_name'] AS first_name,
    cells['last_name'] AS last_name,
    cells['email'] AS email,
    cells['phone_number'] AS phone_number,
    cells['city'] AS city,
    cells['signup_date'] AS signup_date,
    cells['last_login_date'] AS last_login_date,
    cells['product_id'] AS product_id,
    cells['product_name'] AS product_name,
    cells['category'] AS category,
    cells['price'] AS price,
    try_cast(regexp_extract(cells['stock_quantity'], '^[+-]?\d+$') AS INT) AS stock_quantity,
    cells['supplier'] AS supplier,
    cells['order_id'] AS order_id,
    cells['order_date'] AS order_date,
    try_cast(regexp_extract(cells['quantity'], '^[+-]?\d+$') AS INT) AS quantity,
    try_cast(regexp_extract(cells['unit_price'],
        '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity) *$', 1
    ) AS DOUBLE) AS unit_price,
    try_cast(regexp_extract(cells['total_amount'],
        '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity) *$', 1
    ) AS DOUBLE) AS total_amount,
    cells['status'] AS status,
    cells['payment_method'] AS payment_method,
    cells['shipping_city'] AS shipping_city
FROM records
