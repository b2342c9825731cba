SELECT
    line_id, entity, file_name, line_no, line_text, len(fields)::INT AS field_count, reason,
    bad_column
FROM inspected_lines
WHERE reason IS NOT NULL
