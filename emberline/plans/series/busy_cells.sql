-- One row for each minute count above 0.
SELECT * REPLACE (minute::INT AS minute), (minute + (day - 1) * 1440)::INT AS global_minute
FROM (
    SELECT * EXCLUDE (counts), unnest(counts) AS calls, generate_subscripts(counts, 1) AS minute
    FROM ${packed_day_rows}
)
WHERE calls > 0
