-- Each function's busy minutes, with the gap before each and the busy minute after it.
SELECT hashfunction, global_minute, invocations,
    global_minute - lag(global_minute) OVER in_order AS gap,
    lead(global_minute) OVER in_order AS next_minute
FROM ${merge_late_series_rows}
WINDOW in_order AS (PARTITION BY hashfunction ORDER BY global_minute)
