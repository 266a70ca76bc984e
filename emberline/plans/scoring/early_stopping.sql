SELECT best_round, best_auc, round AS stop_round, n_trees, round < n_trees AS stopped_early
FROM (
    SELECT round, max(round) OVER () AS n_trees, max(auc) OVER so_far AS best_auc,
        arg_min(round, (-auc, round)) OVER so_far AS best_round
    FROM ${auc_per_tree}
    WHERE auc IS NOT NULL
    WINDOW so_far AS (ORDER BY round)
)
WHERE round IN (best_round + 50, n_trees)
ORDER BY round
LIMIT 1
