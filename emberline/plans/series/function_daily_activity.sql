WITH active AS (
    SELECT hashfunction, day, sum(invocations) AS calls, count(DISTINCT global_minute) AS minutes
    FROM ${identified_rows}
    GROUP BY ALL
), calendar AS (
    SELECT hashfunction, unnest(generate_series(min(day), 14))::INT AS day
    FROM active
    GROUP BY hashfunction
)
SELECT hashfunction, day,
    coalesce(calls, 0)::BIGINT AS calls,
    coalesce(minutes, 0) AS busy_minutes,
    (count(minutes) OVER so_far)::INT AS days_active_so_far,
    day - max(day) FILTER (minutes > 0) OVER so_far AS days_idle
FROM calendar LEFT JOIN active USING (hashfunction, day)
WINDOW so_far AS (PARTITION BY hashfunction ORDER BY day)
