WITH cells AS (
    SELECT * FROM ${busy_cells} WHERE hashapp IS NOT NULL
), minutes AS (
    SELECT day, minute,
        row_number() OVER (PARTITION BY day ORDER BY sum(calls) DESC, minute) <= 15 AS is_peak
    FROM cells
    GROUP BY day, minute
), apps AS (
    SELECT day, hashapp, sum(calls) AS calls, (sum(calls) FILTER (is_peak))::BIGINT AS peak_calls
    FROM cells JOIN minutes USING (day, minute)
    GROUP BY ALL
), bursts AS (
    SELECT day, hashapp,
        max(averageallocatedmb) / nullif(avg(averageallocatedmb), 0) AS burst_factor
    FROM daily_memory
    WHERE day <= 12
    GROUP BY ALL
)
SELECT day, hashapp, peak_calls,
    peak_calls / sum(peak_calls) OVER (PARTITION BY day) AS peak_share,
    calls / sum(calls) OVER (PARTITION BY day) AS day_share,
    burst_factor
FROM apps LEFT JOIN bursts USING (day, hashapp)
QUALIFY peak_calls > 0
