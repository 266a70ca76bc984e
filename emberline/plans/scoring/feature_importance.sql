WITH features AS (
    SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place
    FROM (
        SELECT ['total_invocations', 'active_minutes', 'days_active', 'max_invocations',
            'recent_invocations', 'early_invocations', 'trend_ratio', 'avg_inv_per_min',
            'activity_density'] AS names
    )
), totals AS (
    SELECT feature, place, count(gain) AS n_splits, coalesce(sum(gain), 0) AS total_gain
    FROM features
    LEFT JOIN (SELECT unnest(nodes, recursive := true) FROM model_trees) USING (feature)
    GROUP BY ALL
)
SELECT feature, row_number() OVER (ORDER BY total_gain DESC, place)::INT AS rank, n_splits,
    total_gain, coalesce(total_gain / nullif(sum(total_gain) OVER (), 0), 0) AS gain_share
FROM totals
