WITH minutes AS (
    SELECT *,
        count(*) OVER (
            PARTITION BY hashapp ORDER BY global_minute RANGE BETWEEN 10 PRECEDING AND 1 PRECEDING
        ) = 0 AS is_cold
    FROM (SELECT DISTINCT day, hashapp, hashfunction, global_minute FROM ${busy_cells})
    WHERE hashapp IS NOT NULL AND hashfunction IS NOT NULL
), slowest AS (
    SELECT day, hashapp, hashfunction, max(average) AS avg_latency,
        max(percentile_average_99) AS tail_latency
    FROM daily_durations
    GROUP BY ALL
)
SELECT day, hashapp, hashfunction, count(*)::INT AS busy_minutes,
    count_if(is_cold)::INT AS cold_minutes, cold_minutes / busy_minutes AS cold_share,
    avg_latency, tail_latency
FROM minutes LEFT JOIN slowest USING (day, hashapp, hashfunction)
GROUP BY day, hashapp, hashfunction, avg_latency, tail_latency
HAVING cold_minutes > 0
