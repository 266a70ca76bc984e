SELECT request_id, received_at, status, probability, will_be_invoked
FROM (SELECT DISTINCT request_id, received_at FROM score_requests)
JOIN ${validate_score_requests} USING (request_id)
LEFT JOIN ${predict_invocations} USING (request_id)
