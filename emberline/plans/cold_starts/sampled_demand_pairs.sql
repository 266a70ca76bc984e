-- Every pair of a day row with calls in the sampled minutes and a duration row of its function.
SELECT day, hashapp, hashfunction,
    minute_1 + minute_2 + minute_720 + minute_1440 AS sample_invocations,
    average AS avg_latency, percentile_average_99 AS tail_latency
FROM daily_invocations JOIN daily_durations USING (day, hashapp, hashfunction)
WHERE sample_invocations > 0
