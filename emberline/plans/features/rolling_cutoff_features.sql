SELECT cutoff_day, hashfunction,
    sum(IF(is_known, invocations, 0))::BIGINT AS total_invocations,
    count(*) FILTER (is_known) AS active_minutes,
    count(DISTINCT day) FILTER (is_known) AS days_active,
    max(IF(is_known, invocations, 0)) AS max_invocations,
    sum(IF(is_known AND day >= cutoff_day - 2, invocations, 0))::BIGINT AS recent_invocations,
    sum(IF(is_known AND day <= 3, invocations, 0))::BIGINT AS early_invocations,
    recent_invocations / (early_invocations + 1) AS trend_ratio,
    total_invocations / nullif(active_minutes, 0) AS avg_inv_per_min,
    active_minutes / nullif(days_active * 1440, 0) AS activity_density,
    bool_or(day BETWEEN cutoff_day + 1 AND cutoff_day + 4)::TINYINT AS label
FROM (
    SELECT *, greatest(day, arrival_day) <= cutoff_day AS is_known
    FROM (SELECT *, unnest([6, 7, 8, 9, 10]) AS cutoff_day FROM ${identified_rows})
)
GROUP BY cutoff_day, hashfunction
HAVING active_minutes > 0
