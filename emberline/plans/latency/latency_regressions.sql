SELECT *, p99_ms / baseline_ms AS ratio
FROM (
    SELECT *, median(p99_ms) OVER week AS baseline_ms, (count(*) OVER week)::INT AS n_baseline_days
    FROM (
        SELECT hashapp, hashfunction, day, max(percentile_average_99) AS p99_ms
        FROM daily_durations
        WHERE hashapp IS NOT NULL AND hashfunction IS NOT NULL AND percentile_average_99 > 0
        GROUP BY ALL
    )
    WINDOW week AS (
        PARTITION BY hashapp, hashfunction ORDER BY day RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
)
WHERE n_baseline_days >= 3 AND p99_ms >= 2 * baseline_ms
