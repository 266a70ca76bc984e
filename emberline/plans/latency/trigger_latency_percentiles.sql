SELECT trigger, count(*) AS n_rows, sum(count)::BIGINT AS runs,
    min(average) FILTER (100 * so_far >= 50 * total) AS p50_ms,
    min(average) FILTER (100 * so_far >= 90 * total) AS p90_ms,
    min(average) FILTER (100 * so_far >= 99 * total) AS p99_ms
FROM (
    SELECT trigger, average, count,
        sum(count) OVER (PARTITION BY trigger ORDER BY average) AS so_far,
        sum(count) OVER (PARTITION BY trigger) AS total
    FROM daily_durations
    JOIN (SELECT DISTINCT day, hashapp, hashfunction, trigger FROM daily_invocations)
        USING (day, hashapp, hashfunction)
    WHERE count > 0 AND average >= 0 AND trigger IS NOT NULL
)
GROUP BY trigger
