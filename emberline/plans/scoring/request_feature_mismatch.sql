SELECT feature, count(*) AS n_compared,
    count(*) FILTER (sent.value < own.value * 0.99) AS n_lower,
    count(*) FILTER (sent.value > own.value * 1.01) AS n_higher,
    (n_lower + n_higher) / n_compared AS mismatch_rate
FROM ${valid_request_values} AS sent
JOIN (SELECT DISTINCT request_id, hashfunction FROM score_requests) USING (request_id)
JOIN ${feature_values} AS own USING (hashfunction, feature)
GROUP BY feature
