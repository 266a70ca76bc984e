WITH readings AS (
    SELECT * FROM daily_memory
    WHERE day BETWEEN 1 AND 12 AND hashapp IS NOT NULL
), limits AS (
    SELECT hashapp, avg(averageallocatedmb) AS avg_mem, max(averageallocatedmb_pct99) AS p99_mem,
        (greatest(ceil(p99_mem * 1.25 / 128), 1) * 128)::BIGINT AS limit_mb
    FROM readings
    WHERE day <= 10
    GROUP BY hashapp
    HAVING p99_mem IS NOT NULL
)
SELECT limits.*, avg_mem / limit_mb AS utilisation,
    count(later.averageallocatedmb_pct100) AS later_readings,
    count(*) FILTER (later.averageallocatedmb_pct100 > limit_mb) AS later_breaches
FROM limits LEFT JOIN readings AS later ON later.hashapp = limits.hashapp AND later.day > 10
GROUP BY ALL
