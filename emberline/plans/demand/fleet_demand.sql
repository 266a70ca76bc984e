SELECT day, hashapp[:8] AS hashapp, minute::INT AS minute, count
FROM (
    SELECT day, hashapp, generate_subscripts(counts, 1) AS minute, unnest(counts) AS count
    FROM (
        SELECT * FROM ${packed_day_rows}
        WHERE day BETWEEN 1 AND 14
        QUALIFY row_number() OVER (PARTITION BY day ORDER BY hashapp, hashfunction, counts) <= 20
    )
)
WHERE count IS NOT NULL
