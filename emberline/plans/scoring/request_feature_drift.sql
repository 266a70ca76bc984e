WITH pooled AS (
    SELECT feature, value, true AS is_training FROM ${feature_values}
    UNION ALL
    SELECT feature, value, false FROM ${valid_request_values}
), placed AS (
    SELECT *,
        count_if(is_training) OVER up_to / nullif(count_if(is_training) OVER whole, 0)
            - count_if(NOT is_training) OVER up_to / nullif(count_if(NOT is_training) OVER whole, 0)
            AS gap,
        min(value) FILTER (is_training) OVER whole AS lowest,
        max(value) FILTER (is_training) OVER whole AS highest
    FROM pooled
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, count(*) FILTER (is_training) AS n_training,
    count(*) FILTER (NOT is_training) AS n_requests, max(abs(gap)) AS ks_distance,
    IF(ks_distance IS NULL, NULL, count(*) FILTER (value NOT BETWEEN lowest AND highest))
        AS n_out_of_range
FROM placed
GROUP BY feature
