SELECT day, hashapp[:8] AS hashapp, averageallocatedmb
FROM daily_memory AS readings
WHERE day BETWEEN 1 AND 12
QUALIFY row_number() OVER (PARTITION BY day ORDER BY readings.hashapp, averageallocatedmb) <= 50
