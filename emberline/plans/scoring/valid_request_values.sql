-- The valid requests with one row per request and feature.
UNPIVOT (
    SELECT * EXCLUDE (status, bad_field) FROM ${validate_score_requests} WHERE status = 'valid'
)
ON COLUMNS(* EXCLUDE (request_id)) INTO NAME feature VALUE value
