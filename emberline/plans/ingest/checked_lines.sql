-- One row per non-empty line: why it is rejected, if it is, its totals and its named fields.
SELECT file_id, line_id,
    CASE
        WHEN bool_or(column_name IS NULL) THEN 'too_many_fields'
        WHEN bool_or(is_unfit) THEN 'bad_number'
    END AS reason,
    arg_min(column_name, position) FILTER (is_unfit) AS bad_column,
    arg_min(text, position) FILTER (is_unfit) AS bad_text,
    count(*) FILTER (text <> '') AS n_values,
    sum(TRY_CAST(text AS DOUBLE)) FILTER (column_type <> 'string') AS number_sum,
    map_from_entries(
        list((column_name, text))
            FILTER (text <> '' AND NOT regexp_full_match(column_name, '[0-9]+'))
    ) AS named
FROM (
    SELECT *,
        text <> '' AND (
            column_type = 'bigint' AND NOT is_bigint OR column_type = 'double' AND NOT is_double
        ) AS is_unfit
    FROM ${line_fields}
)
GROUP BY file_id, line_id
