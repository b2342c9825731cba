SELECT
    shipping_city, payment_method, count(*) AS order_count,
    count(*) FILTER (status = 'delivered') AS delivered,
    count(*) FILTER (status = 'shipped') AS shipped,
    count(*) FILTER (status = 'pending') AS pending,
    count(*) FILTER (status = 'cancelled') AS cancelled,
    order_count - delivered - shipped - pending - cancelled AS other_status,
    cancelled / order_count AS cancel_rate,
    sum(if(status IN ('pending', 'shipped'), amount, 0))::DOUBLE AS open_amount,
    min(order_date) FILTER (status IN ('pending', 'shipped')) AS oldest_open_date
FROM current_orders
GROUP BY shipping_city, payment_method
