SELECT hashfunction, calls AS invocations, global_minute, day FROM ${busy_cells}
