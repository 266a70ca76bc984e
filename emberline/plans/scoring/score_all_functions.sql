WITH subjects AS MATERIALIZED (SELECT *, hashfunction AS subject FROM ${build_feature_matrix})
SELECT hashfunction, label, probability, will_be_invoked
FROM subjects JOIN ${subject_probabilities} USING (subject)
