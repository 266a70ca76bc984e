SELECT hashfunction, min(global_minute) AS start_minute, max(global_minute) AS end_minute,
    count(*)::INT AS busy_minutes, sum(invocations)::BIGINT AS calls
FROM (
    SELECT *,
        count(*) FILTER (gap > 10) OVER (PARTITION BY hashfunction ORDER BY global_minute)
            AS session
    FROM ${busy_minute_gaps}
)
GROUP BY hashfunction, session
