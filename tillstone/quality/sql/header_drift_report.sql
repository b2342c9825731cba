WITH columns AS (
    SELECT *, unnest(generate_series(1, greatest(len(fields), len(expected))))::INT AS column_no
    FROM feed_lines
    WHERE line_no = 1
),
named AS (
    SELECT *, fields[column_no] AS header_name, expected[column_no] AS expected_name FROM columns
)
SELECT
    line_id, column_no, entity, file_name, header_name,
    lower(array_to_string(list_transform(
        generate_series(1, length(header_name)),
        lambda place: if(
            place > 1 AND regexp_matches(
                header_name[place - 1:place + 1], '(?s)^(.[A-Z][a-z]|[a-z0-9][A-Z])'
            ), '_', ''
        ) || header_name[place]
    ), '')) AS snake_name,
    expected_name,
    CASE WHEN header_name IS NULL THEN 'missing'
         WHEN snake_name = expected_name THEN 'ok'
         WHEN list_contains(expected, snake_name) THEN 'moved'
         ELSE 'unknown'
    END AS finding
FROM named
