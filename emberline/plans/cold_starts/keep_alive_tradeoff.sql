WITH functions AS (
    SELECT keep_alive, hashfunction, count(*) AS busy,
        count(*) FILTER (gap IS NULL OR gap > keep_alive) AS cold,
        sum(least(coalesce(next_minute, 20161) - global_minute - 1, keep_alive)) AS idle
    FROM (SELECT *, unnest([5, 10, 20, 60, 120]) AS keep_alive FROM ${busy_minute_gaps})
    GROUP BY keep_alive, hashfunction
)
SELECT keep_alive, coalesce(sum(cold), 0)::BIGINT AS cold_starts,
    sum(cold) / sum(busy) AS cold_share,
    count(*) FILTER (cold = busy) AS always_cold_functions,
    coalesce(sum(idle), 0)::BIGINT AS idle_warm_minutes
FROM (SELECT unnest([5, 10, 20, 60, 120]) AS keep_alive) LEFT JOIN functions USING (keep_alive)
GROUP BY keep_alive
