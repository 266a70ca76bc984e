SELECT hashapp, hashfunction,
    sum(IF(day <= 10, calls, 0))::BIGINT AS total_invocations,
    count(*) FILTER (day <= 10) AS active_minutes,
    count(DISTINCT day) FILTER (day <= 10) AS days_active,
    max(IF(day <= 10, calls, 0)) AS max_invocations,
    sum(IF(day BETWEEN 8 AND 10, calls, 0))::BIGINT AS recent_invocations,
    sum(IF(day <= 3, calls, 0))::BIGINT AS early_invocations,
    recent_invocations / (early_invocations + 1) AS trend_ratio,
    total_invocations / nullif(active_minutes, 0) AS avg_inv_per_min,
    active_minutes / nullif(days_active * 1440, 0) AS activity_density,
    (max(day) > 10)::TINYINT AS label
FROM ${busy_cells}
WHERE hashapp IS NOT NULL AND hashfunction IS NOT NULL
GROUP BY hashapp, hashfunction
HAVING active_minutes > 0
