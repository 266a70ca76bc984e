SELECT time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(earlier) AS window_start,
    count(*) AS n_requests,
    count(*) FILTER (status <> 'valid') AS n_rejected,
    count(*) FILTER (status = 'malformed') AS n_malformed,
    n_rejected / n_requests AS reject_rate
FROM (
    SELECT DISTINCT request_id, received_at, unnest([0, 15, 30, 45]) AS earlier FROM score_requests
)
JOIN ${validate_score_requests} USING (request_id)
GROUP BY window_start
