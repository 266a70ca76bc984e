-- The AUC of the stored model's first tree, its first two, and so on.
WITH subjects AS MATERIALIZED (
    SELECT *, hashfunction AS subject FROM ${build_feature_matrix}
), scores AS (
    SELECT row_number() OVER so_far AS scorer, sum(leaf_value) OVER so_far AS score, label
    FROM subjects JOIN ${subject_leaves} USING (subject)
    WINDOW so_far AS (PARTITION BY subject ORDER BY tree_no)
)
SELECT scorer::INT AS round, auc FROM ${scorer_aucs}
