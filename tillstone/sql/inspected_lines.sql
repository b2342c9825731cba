-- The feeds' lines with their numbers read and, for corrupt records, the reason.
SELECT
    *,
    try_cast(regexp_extract(fields[5], '^[+-]?\d+$') AS INT) AS whole_number,
    list_transform(fields[6:7], lambda field: try_cast(
        regexp_extract(field, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity) *$', 1)
        AS DOUBLE
    )) AS amounts,
    CASE WHEN len(fields) <> len(expected) OR entity = 'customers' THEN NULL
         WHEN fields[5] IS NOT NULL AND whole_number IS NULL THEN expected[5]
         WHEN entity = 'products' THEN NULL
         WHEN fields[6] IS NOT NULL AND amounts[1] IS NULL THEN expected[6]
         WHEN fields[7] IS NOT NULL AND amounts[2] IS NULL THEN expected[7]
    END AS bad_column,
    CASE WHEN NOT is_record THEN NULL
         WHEN len(fields) < len(expected) THEN 'too_few_fields'
         WHEN len(fields) > len(expected) THEN 'too_many_fields'
         WHEN bad_column IS NOT NULL THEN 'bad_number'
    END AS reason
FROM feed_lines
