SELECT least(floor(10 * probability), 9)::INT AS bin, count(*) AS n_requests,
    avg(probability) AS mean_probability, avg(outcome) AS observed_rate,
    avg((probability - outcome) ** 2) AS brier_score
FROM (
    SELECT probability,
        (hashfunction IN (SELECT hashfunction FROM ${identified_rows} WHERE day > 10))::INT
            AS outcome
    FROM ${predict_invocations}
    JOIN (SELECT DISTINCT request_id, hashfunction FROM score_requests) USING (request_id)
    WHERE hashfunction IS NOT NULL
)
GROUP BY bin
