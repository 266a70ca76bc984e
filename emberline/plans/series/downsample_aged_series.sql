WITH dated AS (SELECT *, (floor((global_minute - 1) / 1440) + 1)::INT AS day FROM minute_series)
SELECT hashfunction, day, (60 * floor((global_minute - 1) / 60) + 1)::INT AS start_minute,
    60 AS span_minutes, sum(invocations)::BIGINT AS invocations, count(*) AS n_rows,
    max(invocations) AS max_invocations
FROM dated
WHERE day <= 10
GROUP BY hashfunction, day, start_minute
UNION ALL
SELECT hashfunction, day, global_minute, 1, invocations, 1, invocations FROM dated WHERE day > 10
