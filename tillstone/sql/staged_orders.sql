-- Raw orders that have both ids, with the status tidied.
SELECT * REPLACE (lower(trim(status, ' ')) AS status)
FROM raw_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
