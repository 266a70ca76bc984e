SELECT * EXCLUDE (horizon_invocations, last_arrival_day),
    recent_invocations / (early_invocations + 1) AS trend_ratio,
    total_invocations / active_minutes AS avg_inv_per_min,
    active_minutes / (days_active * 1440) AS activity_density,
    (horizon_invocations > 0)::TINYINT AS label
FROM ${function_totals}
WHERE active_minutes > 0
