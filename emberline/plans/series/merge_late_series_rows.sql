SELECT hashfunction, global_minute, day,
    sum(invocations)::BIGINT AS invocations,
    count(*) AS n_rows,
    count(*) FILTER (arrival_day > day) AS n_late
FROM ${identified_rows}
GROUP BY ALL
