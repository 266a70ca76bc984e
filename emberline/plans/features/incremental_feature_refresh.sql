SELECT * FROM ${function_totals}
