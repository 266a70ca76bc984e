WITH counted AS (
    SELECT file_id, position, text, is_bigint, is_double
    FROM ${line_fields}
    QUALIFY bool_and(column_name IS NOT NULL) OVER (PARTITION BY line_id) AND text <> ''
)
SELECT file_id, headers.position, column_name,
    CASE
        WHEN count(text) = 0 THEN 'empty'
        WHEN bool_and(is_bigint) THEN 'bigint'
        WHEN bool_and(is_double) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(text) AS n_values
FROM ${header_columns} AS headers
LEFT JOIN counted USING (file_id, position)
GROUP BY ALL
