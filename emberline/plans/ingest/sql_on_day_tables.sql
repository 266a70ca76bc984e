WITH loaded AS MATERIALIZED (
    SELECT line_id, day, table_name, named, named['hashapp'] AS hashapp,
        named['hashfunction'] AS hashfunction
    FROM ${checked_lines} JOIN ${loadable_files} USING (file_id)
    WHERE reason IS NULL AND day BETWEEN 1 AND 14
), counts AS (
    SELECT line_id,
        max(n) FILTER (column_name = '1') AS minute_1,
        max(n) FILTER (column_name = '2') AS minute_2,
        max(n) FILTER (column_name = '720') AS minute_720,
        max(n) FILTER (column_name = '1440') AS minute_1440,
        sum(n) FILTER (n > 0) AS calls
    FROM (SELECT *, TRY_CAST(text AS BIGINT) AS n FROM ${line_fields})
    WHERE regexp_full_match(column_name, '[0-9]+')
    GROUP BY line_id
), tails AS (
    SELECT day, hashapp, hashfunction,
        max(TRY_CAST(named['percentile_average_99'] AS DOUBLE)) AS tail_latency
    FROM loaded
    WHERE table_name = printf('function_durations_percentiles.anon.d%02d', day)
    GROUP BY ALL
)
SELECT day, hashapp, hashfunction, named['trigger'] AS trigger, minute_1, minute_2, minute_720,
    minute_1440, coalesce(calls, 0)::BIGINT AS calls, tail_latency
FROM loaded LEFT JOIN counts USING (line_id) LEFT JOIN tails USING (day, hashapp, hashfunction)
WHERE table_name = printf('invocations_per_function_md.anon.d%02d', day)
