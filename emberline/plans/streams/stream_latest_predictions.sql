SELECT hashfunction, request_id, received_at, probability, will_be_invoked
FROM score_requests JOIN ${predict_invocations} USING (request_id)
WHERE hashfunction IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hashfunction ORDER BY received_at DESC, request_id DESC) = 1
