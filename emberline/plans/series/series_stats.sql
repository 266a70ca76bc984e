WITH dated AS (SELECT *, (global_minute - 1) // 1440 + 1 AS own_day FROM minute_series)
SELECT day::INT AS day,
    count(own_day) FILTER (day IN (0, own_day)) AS n_rows,
    coalesce(sum(invocations) FILTER (day IN (0, own_day)), 0)::BIGINT AS invocations,
    count(DISTINCT hashfunction) FILTER (day IN (0, own_day)) AS n_functions,
    count(DISTINCT hashfunction) AS functions_so_far,
    count(own_day) FILTER (day IN (0, own_day) AND arrival_day > own_day) AS n_late
FROM generate_series(0, 14) AS days(day)
LEFT JOIN dated ON day = 0 OR own_day <= day
GROUP BY day
