WITH scores AS (
    SELECT 'model' AS scorer, probability AS score, label FROM ${score_all_functions}
    UNION ALL
    SELECT feature, value, label FROM ${feature_values}
)
SELECT scorer, auc, n_positive, n_negative FROM ${scorer_aucs}
