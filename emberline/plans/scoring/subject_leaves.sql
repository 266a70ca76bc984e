-- The leaf that each row of `subjects` reaches in each tree. The enclosing statement defines
-- `subjects`, with a unique `subject` and the nine features.
WITH RECURSIVE nodes AS (
    SELECT tree_no, generate_subscripts(nodes, 1) - 1 AS position, unnest(nodes, recursive := true)
    FROM model_trees
), walk(subject, tree_no, position) AS (
    SELECT subject, unnest((SELECT list(tree_no) FROM model_trees)), 0 FROM subjects
    UNION ALL
    SELECT subject, tree_no,
        IF(
            CASE feature
                WHEN 'total_invocations' THEN total_invocations
                WHEN 'active_minutes' THEN active_minutes
                WHEN 'days_active' THEN days_active
                WHEN 'max_invocations' THEN max_invocations
                WHEN 'recent_invocations' THEN recent_invocations
                WHEN 'early_invocations' THEN early_invocations
                WHEN 'trend_ratio' THEN trend_ratio
                WHEN 'avg_inv_per_min' THEN avg_inv_per_min
                WHEN 'activity_density' THEN activity_density
            END <= threshold,
            left_node, right_node
        )
    FROM walk JOIN nodes USING (tree_no, position) JOIN subjects USING (subject)
    WHERE feature IS NOT NULL
)
SELECT subject, tree_no, leaf_value
FROM walk JOIN nodes USING (tree_no, position)
WHERE feature IS NULL
