SELECT model, column_name, cell AS repeated_value, count(*) AS n_records
FROM mart_cells
JOIN declared_checks USING (model, column_name)
WHERE check_name = 'unique' AND cell IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
