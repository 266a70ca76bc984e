-- The CSV files with a header, the table that each belongs to, and its day if it has one.
SELECT *, TRY_CAST(regexp_extract(table_name, '\.anon\.d([0-9][0-9])$', 1) AS INT) AS day
FROM (
    SELECT *, lower(file_name[:-5]) AS table_name
    FROM trace_files
    WHERE ends_with(file_name, '.csv') AND header_line IS NOT NULL
)
