WITH held AS (
    SELECT day, hashapp, avg(averageallocatedmb) AS avg_mem
    FROM daily_memory
    WHERE day BETWEEN 1 AND 12 AND hashapp IS NOT NULL AND averageallocatedmb IS NOT NULL
    GROUP BY ALL
), called AS (
    SELECT day, hashapp, sum(calls) AS n FROM ${busy_cells} GROUP BY ALL
), computed AS (
    SELECT day, hashapp, sum(count * average / 1000) AS seconds
    FROM daily_durations
    WHERE count > 0 AND average >= 0
    GROUP BY ALL
)
SELECT day, hashapp, avg_mem, coalesce(n, 0)::BIGINT AS calls,
    coalesce(seconds, 0) AS compute_seconds, compute_seconds * avg_mem / 1024 AS gb_seconds,
    calls = 0 AS is_idle
FROM held LEFT JOIN called USING (day, hashapp) LEFT JOIN computed USING (day, hashapp)
