SELECT day,
    named['hashapp'] AS hashapp,
    named['hashfunction'] AS hashfunction,
    TRY_CAST(named['average'] AS DOUBLE) AS average,
    TRY_CAST(named['count'] AS BIGINT) AS count,
    TRY_CAST(named['percentile_average_99'] AS DOUBLE) AS percentile_average_99,
    file_id,
    count(*) OVER same_key AS n_versions
FROM ${checked_lines} JOIN ${loadable_files} USING (file_id)
WHERE reason IS NULL
    AND day BETWEEN 1 AND 14
    AND table_name = printf('function_durations_percentiles.anon.d%02d', day)
    AND hashapp IS NOT NULL AND hashfunction IS NOT NULL
WINDOW same_key AS (PARTITION BY day, hashapp, hashfunction)
QUALIFY row_number() OVER (same_key ORDER BY delivered_at DESC, file_id DESC, line_id DESC) = 1
