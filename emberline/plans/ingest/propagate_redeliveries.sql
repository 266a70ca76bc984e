WITH newest AS (
    SELECT file_id, file_name, delivered_at, header_line
    FROM ${loadable_files}
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY delivered_at DESC, file_id DESC) = 1
)
SELECT * FROM (WITH trace_files AS (SELECT * FROM newest) SELECT * FROM ${features_of_files})
