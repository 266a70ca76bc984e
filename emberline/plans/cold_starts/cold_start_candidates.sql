SELECT row_number() OVER (
        ORDER BY tail_latency DESC, hashapp, hashfunction, sample_invocations, avg_latency
    )::INT AS rank,
    * EXCLUDE (day)
FROM ${sampled_demand_pairs}
WHERE day = 4
QUALIFY rank <= 10
