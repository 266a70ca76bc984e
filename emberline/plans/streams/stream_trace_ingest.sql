SELECT file_id, table_name, n_rows, n_rejected, number_sum FROM ${file_totals}
