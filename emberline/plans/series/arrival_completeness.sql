SELECT *,
    sum(calls) OVER (PARTITION BY day ORDER BY delay_days) / sum(calls) OVER (PARTITION BY day)
        AS share_known
FROM (
    SELECT ((global_minute - 1) // 1440 + 1)::INT AS day, arrival_day - day AS delay_days,
        count(*) AS n_rows, sum(invocations)::BIGINT AS calls
    FROM minute_series
    GROUP BY day, arrival_day
)
