SELECT table_name, file_id, count(*) OVER (PARTITION BY table_name) - 1 AS n_replaced,
    n_rows, number_sum
FROM ${file_totals}
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY delivered_at DESC, file_id DESC) = 1
