WITH verdicts AS (
    SELECT customer_id AS id,
           unnest(['email_malformed', 'phone_placeholder', 'login_before_signup']) AS rule,
           unnest([NOT regexp_full_match(email, '[^@ ]+@[^@ ]+'),
                   NOT regexp_matches(phone_number, '[1-9]'),
                   last_login_date < signup_date]) AS is_broken
    FROM current_customers
    UNION ALL
    SELECT product_id, unnest(['price_not_positive', 'stock_negative']),
           unnest([price <= 0 OR NOT isfinite(price), stock_quantity < 0])
    FROM current_products
    UNION ALL
    SELECT order_id,
           unnest(['status_unknown', 'quantity_not_positive', 'unit_price_not_positive',
                   'date_placeholder', 'date_after_its_batch']),
           unnest([status NOT IN ('pending', 'shipped', 'delivered', 'cancelled'), quantity <= 0,
                   unit_price <= 0 OR NOT isfinite(unit_price), order_date < DATE '2000-01-01',
                   order_date > try_cast(batch_id[:10] AS DATE)])
    FROM current_orders
)
SELECT
    entity, rule, count(id) AS rows_checked, count(*) FILTER (is_broken) AS failures,
    min(id) FILTER (is_broken) AS example_id
FROM (VALUES
    ('customers', 'email_malformed'), ('customers', 'phone_placeholder'),
    ('customers', 'login_before_signup'), ('products', 'price_not_positive'),
    ('products', 'stock_negative'), ('orders', 'status_unknown'),
    ('orders', 'quantity_not_positive'), ('orders', 'unit_price_not_positive'),
    ('orders', 'date_placeholder'), ('orders', 'date_after_its_batch')
) rules (entity, rule)
LEFT JOIN verdicts USING (rule)
GROUP BY entity, rule
