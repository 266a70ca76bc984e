SELECT hashfunction, global_minute, invocations AS calls,
    coalesce(max(invocations) OVER past_hour, 0) AS previous_peak,
    coalesce(sum(invocations) OVER past_hour, 0)::BIGINT AS previous_calls
FROM ${merge_late_series_rows}
WINDOW past_hour AS (
    PARTITION BY hashfunction ORDER BY global_minute RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING
)
QUALIFY global_minute > 60 AND calls >= 20 AND calls >= 5 * previous_peak
