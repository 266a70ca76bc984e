SELECT first_day, day,
    count(*) AS cohort_size,
    count(*) FILTER (list_contains(days, day)) AS n_active,
    count(*) FILTER (list_max(days) >= day) AS n_surviving,
    n_active / cohort_size AS retention
FROM (
    SELECT list_min(days) AS first_day, days,
        unnest(generate_series(list_min(days), 14))::INT AS day
    FROM (SELECT list(DISTINCT day) AS days FROM ${identified_rows} GROUP BY hashfunction)
)
GROUP BY first_day, day
