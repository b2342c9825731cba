-- Current orders that are not cancelled.
SELECT *, coalesce(quantity, 0) AS units, date_trunc('month', order_date)::DATE AS order_month
FROM current_orders
WHERE status IS DISTINCT FROM 'cancelled'
