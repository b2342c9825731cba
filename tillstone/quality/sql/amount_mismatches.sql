WITH compared AS (
    SELECT *,
           round(try_cast(unit_price::VARCHAR AS DECIMAL(38, 16)) * quantity, 2) AS expected,
           if(isfinite(total_amount), amount, NULL) - expected AS gap
    FROM current_orders
    WHERE quantity IS NOT NULL AND isfinite(unit_price)
)
SELECT
    order_id, batch_id, quantity, unit_price, total_amount,
    expected::DOUBLE AS expected_amount, gap::DOUBLE AS difference,
    CASE WHEN gap > 0 THEN 'over' WHEN gap < 0 THEN 'under' ELSE 'missing' END AS finding
FROM compared
WHERE gap IS DISTINCT FROM 0
