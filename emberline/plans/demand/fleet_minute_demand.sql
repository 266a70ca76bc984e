SELECT *, (sum(calls) OVER (ORDER BY global_minute ROWS 59 PRECEDING))::BIGINT AS calls_last_hour
FROM (
    SELECT global_minute::INT AS global_minute,
        coalesce(sum(calls), 0)::BIGINT AS calls,
        count(DISTINCT hashapp || '/' || hashfunction) AS active_functions,
        count(DISTINCT hashapp) AS active_apps
    FROM generate_series(1, 20160) AS minutes(global_minute)
    LEFT JOIN ${busy_cells} USING (global_minute)
    GROUP BY ALL
)
