-- The stored model's answer for each row of the enclosing statement's `subjects`.
SELECT subject, 1 / (1 + exp(-sum(leaf_value))) AS probability,
    probability >= 0.5 AS will_be_invoked
FROM ${subject_leaves}
GROUP BY subject
