SELECT day, rank, hashapp[:8] AS hashapp, avg_ms, p99_ms
FROM ${worst_tails}
WHERE day BETWEEN 1 AND 14
