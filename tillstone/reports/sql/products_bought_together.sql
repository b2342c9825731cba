WITH purchases AS (
    SELECT customer_id, product_id, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM sales
    WHERE product_id IS NOT NULL
    GROUP BY customer_id, product_id
)
SELECT
    a.product_id,
    (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT
        AS partner_rank,
    b.product_id AS partner_id,
    count(*) AS shared_buyers,
    count(*) / a.buyers AS confidence,
    confidence / (b.buyers / (SELECT count(DISTINCT customer_id) FROM purchases)) AS lift
FROM purchases a
JOIN purchases b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING count(*) >= 3
QUALIFY partner_rank <= 5
