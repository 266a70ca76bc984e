SELECT day, hashapp, hashfunction, trigger,
    list_sum(busy)::BIGINT AS calls, len(busy)::INT AS busy_minutes, list_max(busy) AS peak_calls,
    average AS avg_latency, percentile_average_99 AS tail_latency
FROM (SELECT *, [n FOR n IN counts IF n > 0] AS busy FROM ${packed_day_rows})
JOIN daily_durations USING (day, hashapp, hashfunction)
WHERE len(busy) > 0
