SELECT ((global_minute - 1) // 60 + 1)::INT AS trace_hour, sum(invocations)::BIGINT AS calls,
    max(minute_calls)::BIGINT AS peak_minute_calls,
    count(DISTINCT hashfunction) AS active_functions
FROM (
    SELECT *, sum(invocations) OVER (PARTITION BY global_minute) AS minute_calls FROM minute_series
)
GROUP BY trace_hour
