WITH run_times AS (
    SELECT day, hashapp, hashfunction, sum(count * average) / sum(count) / 60000 AS run_minutes
    FROM daily_durations
    WHERE count > 0 AND average >= 0
    GROUP BY ALL
), runs AS (
    SELECT *, unnest(range(least(greatest(ceil(run_minutes - 1e-9), 1), 20160)::INT)) AS elapsed
    FROM ${busy_cells} LEFT JOIN run_times USING (day, hashapp, hashfunction)
    WHERE hashapp IS NOT NULL
), minutes AS (
    SELECT hashapp, sum(calls * IF(run_minutes - elapsed > 1, 1, run_minutes - elapsed)) AS running,
        sum(IF(elapsed = 0, calls, 0)) AS called,
        sum(IF(elapsed = 0 AND run_minutes IS NOT NULL, calls, 0)) AS measured
    FROM runs
    GROUP BY hashapp, global_minute + elapsed
)
SELECT hashapp, max(running) AS peak_concurrency, avg(running) AS mean_concurrency,
    sum(measured) / sum(called) AS measured_share
FROM minutes
GROUP BY hashapp
