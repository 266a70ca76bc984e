-- The wide day rows with their minute columns as one list.
SELECT day, hashowner, hashapp, hashfunction, trigger, [*COLUMNS('^minute_')] AS counts
FROM daily_invocations
