SELECT hashapp, count(DISTINCT day)::INT AS n_days, avg(mb) AS avg_mem, max(mb) AS peak_mem,
    first(day ORDER BY mb DESC, day) AS peak_day,
    peak_mem / nullif(avg_mem, 0) AS burst_factor,
    avg(mb) FILTER (day = last_day) / nullif(avg(mb) FILTER (day = first_day), 0) AS growth
FROM (
    SELECT hashapp, day, averageallocatedmb AS mb,
        min(day) OVER (PARTITION BY hashapp) AS first_day,
        max(day) OVER (PARTITION BY hashapp) AS last_day
    FROM daily_memory
    WHERE day BETWEEN 1 AND 12 AND hashapp IS NOT NULL AND averageallocatedmb IS NOT NULL
)
GROUP BY hashapp
