-- The 16 checks on the marts over all raw batches.
SELECT
    model, column_name, check_name,
    coalesce(sum(CASE
        WHEN check_name = 'not_null' AND cell IS NULL THEN holders
        WHEN check_name = 'unique' AND cell IS NOT NULL AND holders > 1 THEN 1
        WHEN check_name = 'relationships' AND cell IS NOT NULL AND models = 1 THEN holders
    END), 0)::BIGINT AS failures,
    failures = 0 AS passed
FROM declared_checks
LEFT JOIN (
    SELECT model, column_name, cell, count(*) AS holders,
           count(*) OVER (PARTITION BY column_name, cell) AS models
    FROM mart_cells
    GROUP BY model, column_name, cell
) USING (model, column_name)
GROUP BY model, column_name, check_name
