SELECT hashfunction, calls, row_number() OVER busiest_first AS rank,
    sum(calls) OVER busiest_first / sum(calls) OVER () AS cumulative_share
FROM (SELECT hashfunction, sum(invocations)::BIGINT AS calls FROM ${identified_rows} GROUP BY ALL)
WINDOW busiest_first AS (ORDER BY calls DESC, hashfunction)
