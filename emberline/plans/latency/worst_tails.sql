-- Each day's ten duration rows with the highest p99.
SELECT day,
    row_number() OVER (
        PARTITION BY day ORDER BY percentile_average_99 DESC, hashapp, hashfunction, average
    )::INT AS rank,
    hashapp, hashfunction, average AS avg_ms, percentile_average_99 AS p99_ms
FROM daily_durations
QUALIFY rank <= 10
