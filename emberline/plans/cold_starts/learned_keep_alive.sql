WITH history AS (
    SELECT hashfunction, count(gap) AS n, list(gap ORDER BY gap) AS known
    FROM ${busy_minute_gaps}
    WHERE global_minute <= 14400
    GROUP BY hashfunction
), policies AS (
    SELECT hashfunction, IF(n >= 5, known[(5 * n + 99) // 100], 1) AS warm_from,
        IF(n >= 5, least(known[(99 * n + 99) // 100], warm_from + 119), 10) AS warm_until
    FROM history
), calls AS (
    SELECT *, IF(global_minute > 14400, gap, NULL) AS later_gap,
        least(coalesce(next_minute, 20161), 20161) - global_minute AS wait
    FROM ${busy_minute_gaps}
)
SELECT hashfunction, warm_from, warm_until, count(later_gap)::INT AS busy_minutes,
    (count(later_gap) FILTER (gap > 1 AND gap NOT BETWEEN warm_from AND warm_until))::INT
        AS cold_starts,
    sum(len([
        m FOR m IN generate_series(warm_from, warm_until) IF m < wait AND global_minute + m > 14400
    ]))::INT AS idle_minutes,
    (count(later_gap) FILTER (gap > 10))::INT AS fixed_cold_starts,
    sum(len([m FOR m IN generate_series(1, 10) IF m < wait AND global_minute + m > 14400]))::INT
        AS fixed_idle_minutes
FROM policies JOIN calls USING (hashfunction)
GROUP BY hashfunction, warm_from, warm_until
