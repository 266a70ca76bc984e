WITH called AS (
    SELECT day, hashapp, hashfunction,
        coalesce(sum(list_sum([n FOR n IN counts IF n > 0])), 0)::BIGINT AS calls
    FROM ${packed_day_rows}
    GROUP BY day, hashapp, hashfunction
), measured AS (
    SELECT day, hashapp, hashfunction, coalesce(sum(count), 0)::BIGINT AS runs
    FROM daily_durations
    GROUP BY ALL
)
SELECT day, hashapp, hashfunction, calls, runs,
    CASE
        WHEN calls IS NULL THEN 'no_invocations'
        WHEN runs IS NULL THEN 'no_durations'
        WHEN calls = runs THEN 'equal'
        ELSE 'different'
    END AS status
FROM called FULL JOIN measured USING (day, hashapp, hashfunction)
WHERE hashapp IS NOT NULL AND hashfunction IS NOT NULL
