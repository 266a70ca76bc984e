SELECT day, hashfunction, sum(invocations)::BIGINT AS estimated_calls,
    (sum(sum(invocations)) OVER (PARTITION BY day))::BIGINT AS day_calls
FROM ${identified_rows}
GROUP BY day, hashfunction
QUALIFY 100 * estimated_calls >= day_calls
