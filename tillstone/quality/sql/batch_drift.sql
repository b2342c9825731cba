WITH cells AS (
    SELECT batch_id,
           unnest(['status', 'payment_method', 'shipping_city', 'product_id']) AS column_name,
           unnest([status, payment_method, shipping_city, product_id]) AS cell
    FROM cleaned_orders
),
counts AS (SELECT batch_id, column_name, cell, count(*) AS holders FROM cells GROUP BY ALL),
steps AS (
    SELECT batch_id, count(*) AS size,
           lag(batch_id) OVER (ORDER BY batch_id) AS previous_batch,
           lag(count(*)) OVER (ORDER BY batch_id) AS previous_size
    FROM cleaned_orders
    GROUP BY batch_id
),
compared AS (
    SELECT steps.batch_id, column_name, previous_batch, size, previous_size, cell,
           sum(if(counts.batch_id = steps.batch_id, holders, 0)) AS later,
           sum(if(counts.batch_id = previous_batch, holders, 0)) AS earlier
    FROM steps
    JOIN counts ON counts.batch_id IN (steps.batch_id, previous_batch)
    WHERE previous_batch IS NOT NULL
    GROUP BY ALL
)
SELECT
    batch_id, column_name, previous_batch,
    sum(abs(later * previous_size - earlier * size)) / (size * previous_size) / 2 AS distance,
    sum(if(cell IS NULL, later, 0)) / size AS null_share,
    sum(if(cell IS NULL, earlier, 0)) / previous_size AS previous_null_share,
    count(cell) FILTER (earlier = 0) AS new_values,
    count(cell) FILTER (later = 0) AS lost_values
FROM compared
GROUP BY batch_id, column_name, previous_batch, size, previous_size
