SELECT
    order_id, o.product_id, order_date, unit_price, p.batch_id AS price_batch, price AS list_price,
    unit_price / if(isfinite(unit_price) AND isfinite(price) AND price > 0, price, NULL)
        AS paid_ratio
FROM current_orders o
LEFT JOIN raw_products p ON p.product_id = o.product_id AND p.processed_at::DATE <= order_date
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY p.processed_at DESC, p.batch_id DESC, price DESC
) = 1
