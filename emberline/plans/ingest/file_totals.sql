-- The control totals of each loadable file.
SELECT file_id, table_name, delivered_at,
    count(line_id) - count(reason) AS n_rows,
    count(reason) AS n_rejected,
    coalesce(sum(n_values) FILTER (reason IS NULL), 0)::BIGINT AS n_values,
    coalesce(sum(number_sum) FILTER (reason IS NULL), 0) AS number_sum
FROM ${loadable_files}
LEFT JOIN ${checked_lines} USING (file_id)
GROUP BY ALL
