WITH forms AS (
    SELECT batch_id, column_name, text,
           CASE WHEN text IS NULL THEN 'missing'
                WHEN parsed IS NULL THEN 'unparsed'
                WHEN text LIKE '%-%' THEN 'iso'
                WHEN day(parsed) <= 12 AND day(parsed) <> month(parsed) THEN 'ambiguous'
                ELSE 'month_first'
           END AS form
    FROM date_texts
    UNION ALL
    SELECT batch_id, column_name, text,
           CASE WHEN text IS NULL THEN 'missing'
                WHEN parsed IS NULL THEN 'unparsed'
                WHEN regexp_matches(text, '[₹,]') THEN 'decorated'
                ELSE 'plain'
           END
    FROM price_texts
)
SELECT
    batch_id, column_name, form, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY batch_id, column_name) AS share,
    min(text) AS example
FROM forms
GROUP BY batch_id, column_name, form
