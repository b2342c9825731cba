WITH orders AS (
    SELECT
        batch_id,
        coalesce(order_id, '') <> '' AS has_order,
        has_order AND coalesce(customer_id, '') <> '' AS is_kept,
        coalesce(try_cast(total_amount::VARCHAR AS DECIMAL(38, 2)), 0) AS amount,
        greatest(1, (SELECT count(*) FROM cleaned_customers c
                     WHERE c.batch_id = o.batch_id AND c.customer_id = o.customer_id))
        * greatest(1, (SELECT count(*) FROM cleaned_products p
                       WHERE p.batch_id = o.batch_id AND p.product_id = o.product_id)) AS copies
    FROM bronze_orders o
)
SELECT
    batch_id,
    count(*) AS bronze_rows,
    count(*) FILTER (NOT has_order) AS no_order_id,
    count(*) FILTER (has_order AND NOT is_kept) AS no_customer_id,
    count(*) FILTER (is_kept) AS silver_rows,
    sum(if(is_kept, copies, 0))::BIGINT AS fact_rows,
    sum(amount)::DOUBLE AS bronze_amount,
    sum(if(is_kept, amount, 0))::DOUBLE AS silver_amount,
    sum(if(is_kept, amount * copies, 0))::DOUBLE AS fact_amount
FROM orders
GROUP BY batch_id
