SELECT * FROM ${worst_tails}
