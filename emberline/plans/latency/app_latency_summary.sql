SELECT day, hashapp,
    count(DISTINCT hashfunction) AS n_functions,
    coalesce(sum(count) FILTER (is_measured), 0)::BIGINT AS runs,
    sum(count * average) FILTER (is_measured) / runs AS mean_ms,
    max(percentile_average_99) AS worst_p99_ms,
    first(hashfunction ORDER BY percentile_average_99 DESC, hashfunction)
        FILTER (percentile_average_99 IS NOT NULL) AS worst_function
FROM (SELECT *, count > 0 AND average >= 0 AS is_measured FROM daily_durations)
WHERE hashapp IS NOT NULL
GROUP BY day, hashapp
