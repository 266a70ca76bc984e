SELECT hashfunction, count(gap) AS n_gaps,
    list(gap ORDER BY gap)[(n_gaps + 1) // 2] AS median_gap,
    list(gap ORDER BY gap)[(99 * n_gaps + 99) // 100] AS p99_gap,
    max(gap) AS max_gap,
    first(gap ORDER BY n_equal DESC, gap) AS usual_gap,
    max(n_equal) / nullif(n_gaps, 0) AS regularity
FROM (
    SELECT *, count(gap) OVER (PARTITION BY hashfunction, gap) AS n_equal FROM ${busy_minute_gaps}
)
GROUP BY hashfunction
