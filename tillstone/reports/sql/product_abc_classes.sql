WITH earners AS (
    SELECT product_id, sum(amount) AS earned
    FROM sales
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING earned > 0
),
ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(earned) OVER best_first AS so_far,
           sum(earned) OVER () AS total
    FROM earners
    WINDOW best_first AS (ORDER BY earned DESC, product_id)
)
SELECT
    product_id, sales_rank, earned::DOUBLE AS revenue, so_far / total AS cumulative_share,
    CASE WHEN (so_far - earned) * 100 < total * 80 THEN 'A'
         WHEN (so_far - earned) * 100 < total * 95 THEN 'B'
         ELSE 'C'
    END AS abc_class
FROM ranked
