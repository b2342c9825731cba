-- The feeds that each landed batch has and lacks.
SELECT
    batch_id, feeds_landed, 3 AS feeds_expected, is_complete,
    nullif(concat_ws(',', if(customer_rows = 0, 'customers', NULL),
                          if(product_rows = 0, 'products', NULL),
                          if(order_rows = 0, 'orders', NULL)), '') AS missing_feeds
FROM landed_batches
