WITH subjects AS MATERIALIZED (
    SELECT *, request_id AS subject FROM ${validate_score_requests} WHERE status = 'valid'
)
SELECT subject AS request_id, probability, will_be_invoked FROM ${subject_probabilities}
