SELECT *,
    calls / nullif(sum(calls) OVER (PARTITION BY trigger), 0) AS share_of_trigger,
    calls / nullif(sum(calls) OVER (PARTITION BY hour), 0) AS share_of_hour
FROM (
    SELECT coalesce(trigger, 'unknown') AS trigger, ((minute - 1) // 60)::INT AS hour,
        sum(IF(n > 0, n, 0))::BIGINT AS calls
    FROM (
        SELECT trigger, generate_subscripts(counts, 1) AS minute, unnest(counts) AS n
        FROM ${packed_day_rows}
    )
    GROUP BY ALL
)
