SELECT CASE grouping(hashowner, hashapp) WHEN 0 THEN 'app' WHEN 1 THEN 'owner' ELSE 'fleet' END
        AS level,
    hashowner, hashapp,
    count(DISTINCT pair) AS n_functions,
    sum(count)::BIGINT AS runs,
    sum(count * average / 1000) AS compute_seconds
FROM (SELECT *, hashapp || '/' || hashfunction AS pair FROM daily_durations)
WHERE hashowner IS NOT NULL AND hashapp IS NOT NULL AND count > 0 AND average >= 0
GROUP BY ROLLUP (hashowner, hashapp)
HAVING count(*) > 0
