SELECT count(*) FILTER (active_minutes > 0) AS n_functions,
    count(*) FILTER (active_minutes > 0 AND horizon_invocations > 0) AS n_positive,
    n_positive / nullif(n_functions, 0) AS positive_rate,
    count(*) FILTER (active_minutes = 0) AS n_horizon_only
FROM ${function_totals}
