WITH faults AS (
    SELECT
        batch_id,
        coalesce(order_id, '') = '' OR coalesce(customer_id, '') = '' AS missing_key,
        CASE WHEN regexp_matches(order_date, '0000') THEN NULL
             WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}')
             THEN try_strptime(order_date, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(order_date, '\d{1,2}/\d{1,2}/\d{4}')
             THEN try_strptime(order_date, '%m/%d/%Y')::DATE
        END IS NULL AS bad_date,
        total_amount IS NULL AS missing_amount,
        coalesce(lower(trim(status, ' ')), '')
            NOT IN ('pending', 'shipped', 'delivered', 'cancelled') AS odd_status
    FROM bronze_orders
)
SELECT
    batch_id, count(*) AS row_count,
    count(*) FILTER (missing_key) AS missing_keys,
    count(*) FILTER (bad_date) AS bad_dates,
    count(*) FILTER (missing_amount) AS missing_amounts,
    count(*) FILTER (odd_status) AS odd_statuses,
    count(*) FILTER (missing_key OR bad_date OR missing_amount OR odd_status) AS faulty_rows,
    faulty_rows * 20 > row_count AS is_flagged
FROM faults
GROUP BY batch_id
