SELECT
    entity, batch_id, file_name,
    coalesce(arg_min(
        list_transform(fields, lambda field: lower(coalesce(field, '')))
            = list_transform(expected, lambda name: replace(name, '_', '')),
        line_id
    ) FILTER (line_no = 1), false) AS header_ok,
    count(*) FILTER (is_record) AS record_count,
    count(reason) AS corrupt_count,
    min(line_no) FILTER (reason IS NOT NULL) AS first_corrupt_line,
    header_ok AND corrupt_count = 0 AS accepted
FROM inspected_lines
GROUP BY entity, batch_id, file_name
