-- The AUC of each scorer in the enclosing statement's `scores`, from the ranks of the positives.
SELECT scorer,
    count(*) FILTER (label = 1) AS n_positive,
    count(*) FILTER (label = 0) AS n_negative,
    (sum(mean_rank * label) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS auc
FROM (
    SELECT scorer, label,
        rank() OVER (PARTITION BY scorer ORDER BY score)
            + (count(*) OVER (PARTITION BY scorer, score) - 1) / 2 AS mean_rank
    FROM scores
)
GROUP BY scorer
