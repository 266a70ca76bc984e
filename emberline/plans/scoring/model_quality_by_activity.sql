WITH scores AS MATERIALIZED (
    SELECT days_active AS scorer, probability AS score, label, will_be_invoked::INT AS decision
    FROM ${score_all_functions} JOIN ${build_feature_matrix} USING (hashfunction, label)
)
SELECT scorer AS days_active, count(*) AS n_functions, avg(label) AS positive_rate,
    avg(score) AS mean_probability,
    coalesce(avg(label) FILTER (decision = 1), 0) AS precision,
    coalesce(avg(decision) FILTER (label = 1), 0) AS recall,
    coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
    auc
FROM scores JOIN ${scorer_aucs} USING (scorer)
GROUP BY scorer, auc
