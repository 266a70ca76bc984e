-- Each function's totals over history, up to minute 14400, and over the horizon after it.
SELECT hashfunction,
    sum(IF(day <= 10, invocations, 0))::BIGINT AS total_invocations,
    count(*) FILTER (day <= 10) AS active_minutes,
    count(DISTINCT day) FILTER (day <= 10) AS days_active,
    max(IF(day <= 10, invocations, 0)) AS max_invocations,
    sum(IF(day BETWEEN 8 AND 10, invocations, 0))::BIGINT AS recent_invocations,
    sum(IF(day <= 3, invocations, 0))::BIGINT AS early_invocations,
    sum(IF(day > 10, invocations, 0))::BIGINT AS horizon_invocations,
    max(arrival_day) AS last_arrival_day
FROM ${identified_rows}
GROUP BY hashfunction
