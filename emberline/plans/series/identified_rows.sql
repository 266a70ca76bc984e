-- The series rows that name their function, with their day.
SELECT *, ((global_minute - 1) // 1440 + 1)::INT AS day
FROM minute_series
WHERE hashfunction IS NOT NULL
