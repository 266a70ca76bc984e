SELECT table_name,
    count(*) AS n_files,
    sum(n_rows)::BIGINT AS n_rows,
    sum(n_rejected)::BIGINT AS n_rejected,
    sum(n_values)::BIGINT AS n_values,
    sum(number_sum) AS number_sum
FROM ${file_totals}
GROUP BY table_name
