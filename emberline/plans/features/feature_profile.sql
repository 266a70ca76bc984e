SELECT feature, label, count(*) AS n_functions, avg(value) AS mean_value,
    stddev_pop(value) AS std_value, min(value) AS min_value,
    list(value ORDER BY value)[(n_functions + 1) // 2] AS median_value,
    list(value ORDER BY value)[(99 * n_functions + 99) // 100] AS p99_value,
    max(value) AS max_value
FROM ${feature_values}
GROUP BY feature, label
