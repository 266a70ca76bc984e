WITH subjects AS MATERIALIZED (
    SELECT *, hashapp || '/' || hashfunction AS subject FROM ${app_function_features}
)
SELECT hashapp, count(*) AS n_functions, max(probability) AS max_probability,
    sum(label)::BIGINT AS n_called_again,
    (
        SELECT avg(averageallocatedmb) FROM daily_memory
        WHERE daily_memory.hashapp = subjects.hashapp AND day BETWEEN 1 AND 10
    ) AS avg_mem
FROM subjects JOIN ${subject_probabilities} USING (subject)
GROUP BY hashapp
HAVING max_probability < 0.5
