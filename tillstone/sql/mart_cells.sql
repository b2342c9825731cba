-- Every value in a checked column of the marts over all raw batches, with its row's id.
SELECT 'dim_customers' AS model, customer_id AS record_id,
       unnest(['customer_key', 'customer_id', 'email']) AS column_name,
       unnest([md5(customer_id), customer_id, email]) AS cell
FROM staged_customers
UNION ALL
SELECT 'dim_products', product_id,
       unnest(['product_key', 'product_id']), unnest([md5(product_id), product_id])
FROM staged_products
UNION ALL
SELECT 'fact_orders', order_id,
       unnest(['order_key', 'customer_key', 'product_key', 'total_amount']),
       unnest([order_key, customer_key, product_key, total_amount::VARCHAR])
FROM order_fact
