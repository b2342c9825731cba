SELECT
    order_id, batch_id, o.customer_id, md5(c.customer_id) AS customer_key,
    o.product_id, md5(p.product_id) AS product_key,
    coalesce(c.copies, 1) * coalesce(p.copies, 1) AS fact_rows
FROM staged_orders o
LEFT JOIN (SELECT customer_id, count(*) AS copies FROM raw_customers GROUP BY ALL) c
    USING (customer_id)
LEFT JOIN (SELECT product_id, count(*) AS copies FROM raw_products GROUP BY ALL) p
    USING (product_id)
