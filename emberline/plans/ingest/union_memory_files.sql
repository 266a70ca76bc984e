SELECT day,
    named['hashowner'] AS hashowner,
    named['hashapp'] AS hashapp,
    TRY_CAST(named['samplecount'] AS BIGINT) AS samplecount,
    TRY_CAST(named['averageallocatedmb'] AS DOUBLE) AS averageallocatedmb,
    TRY_CAST(named['averageallocatedmb_pct100'] AS DOUBLE) AS averageallocatedmb_pct100,
    named['host_note'] AS host_note
FROM ${checked_lines} JOIN ${loadable_files} USING (file_id)
WHERE reason IS NULL
    AND day BETWEEN 1 AND 12
    AND table_name = printf('app_memory_percentiles.anon.d%02d', day)
