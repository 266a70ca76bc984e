WITH expected AS (
    SELECT printf('%s.anon.d%02d', family, day) AS table_name, family, day::INT AS day
    FROM (
        SELECT family, unnest(generate_series(1, last_day)) AS day
        FROM (
            VALUES ('invocations_per_function_md', 14), ('function_durations_percentiles', 14),
                ('app_memory_percentiles', 12)
        ) AS families(family, last_day)
    )
), widths AS (
    SELECT table_name, count(DISTINCT column_name)::INT AS n_columns
    FROM ${loadable_files} JOIN ${header_columns} USING (file_id)
    GROUP BY table_name
)
SELECT table_name, family, day,
    CASE WHEN n_rows IS NULL THEN 'missing' WHEN n_rows = 0 THEN 'empty' ELSE 'loaded' END
        AS status,
    n_columns, n_rows
FROM widths
JOIN ${ingest_trace_files} USING (table_name)
FULL JOIN expected USING (table_name)
