WITH stacked AS (
    SELECT 'daily_invocations' AS table_name, day, [hashapp, hashfunction] AS key,
        [hashowner, trigger] AS labels, counts::DOUBLE[] AS measures
    FROM ${packed_day_rows}
    UNION ALL
    SELECT 'daily_durations', day, [hashapp, hashfunction], [hashowner],
        [*COLUMNS(* EXCLUDE (day, hashowner, hashapp, hashfunction))]
    FROM daily_durations
    UNION ALL
    SELECT 'daily_memory', day, [hashapp], [hashowner],
        [*COLUMNS(* EXCLUDE (day, hashowner, hashapp))]
    FROM daily_memory
), flagged AS (
    SELECT *, list_count(key) = len(key) AS has_key,
        list_count(labels) = len(labels) AS has_labels,
        list_count(measures) = len(measures) AS has_measures
    FROM stacked
)
SELECT table_name, day,
    count(*) AS n_rows,
    count(*) FILTER (NOT has_key) AS n_null_key,
    count(*) FILTER (has_key) - count(DISTINCT key) FILTER (has_key) AS n_repeated_keys,
    count(*) - count(DISTINCT (key, labels, measures)) AS n_repeated_rows,
    count(*) FILTER (NOT has_measures) AS n_null_measure,
    count(*) FILTER (list_min(measures) < 0) AS n_negative,
    count(*) FILTER (has_key AND has_labels AND has_measures) AS n_complete
FROM flagged
GROUP BY table_name, day
