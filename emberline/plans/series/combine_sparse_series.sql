SELECT hashfunction, calls AS invocations, global_minute
FROM ${busy_cells}
WHERE day BETWEEN 1 AND 14
