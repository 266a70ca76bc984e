-- The feature matrix of the series that the invocation files of days 1 to 14 make.
WITH minute_series AS (
    SELECT named['hashfunction'] AS hashfunction,
        TRY_CAST(text AS BIGINT) AS invocations,
        TRY_CAST(column_name AS INT) + (day - 1) * 1440 AS global_minute,
        day AS arrival_day
    FROM ${line_fields}
    JOIN ${checked_lines} USING (file_id, line_id)
    JOIN ${loadable_files} USING (file_id)
    WHERE reason IS NULL
        AND day BETWEEN 1 AND 14
        AND table_name = printf('invocations_per_function_md.anon.d%02d', day)
        AND global_minute IS NOT NULL AND invocations > 0
)
SELECT * FROM ${build_feature_matrix}
