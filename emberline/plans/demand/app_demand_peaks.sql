SELECT hashapp,
    sum(load)::BIGINT AS calls,
    count(*) AS busy_minutes,
    max(load)::BIGINT AS peak_calls,
    first(global_minute ORDER BY load DESC, global_minute) AS peak_minute,
    max(load) / avg(load) AS peak_to_mean
FROM (SELECT hashapp, global_minute, sum(calls) AS load FROM ${busy_cells} GROUP BY ALL)
WHERE hashapp IS NOT NULL
GROUP BY hashapp
