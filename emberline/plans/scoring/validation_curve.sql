SELECT round, auc
FROM ${auc_per_tree}
WHERE round % 25 = 0 OR round = (SELECT count(*) FROM model_trees)
