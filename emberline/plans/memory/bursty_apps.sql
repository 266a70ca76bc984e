SELECT row_number() OVER (ORDER BY burst_factor DESC, hashapp)::INT AS rank, *
FROM (
    SELECT hashapp, avg(averageallocatedmb) AS avg_mem, max(averageallocatedmb) AS peak_mem,
        peak_mem / avg_mem AS burst_factor
    FROM daily_memory
    WHERE day = 1
    GROUP BY hashapp
    HAVING avg_mem > 5
)
QUALIFY rank <= 10
