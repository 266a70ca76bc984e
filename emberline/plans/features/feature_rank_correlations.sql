WITH ranked AS (
    SELECT hashfunction, feature,
        rank() OVER (PARTITION BY feature ORDER BY value)
            + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mean_rank
    FROM (
        SELECT hashfunction, feature, value FROM ${feature_values}
        UNION ALL
        SELECT hashfunction, 'label', label FROM ${build_feature_matrix}
    )
)
SELECT a.feature AS column_a, b.feature AS column_b,
    nullif(corr(a.mean_rank, b.mean_rank), 'NaN') AS correlation
FROM ranked AS a JOIN ranked AS b ON a.hashfunction = b.hashfunction AND a.feature < b.feature
GROUP BY ALL
