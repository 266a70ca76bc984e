WITH loaded AS (
    SELECT file_id, column_name, text
    FROM ${line_fields}
    WHERE text <> '' AND line_id IN (SELECT line_id FROM ${checked_lines} WHERE reason IS NULL)
)
SELECT table_name, column_name, column_type, count(text) AS n_values
FROM ${loadable_files}
JOIN ${header_columns} USING (file_id)
LEFT JOIN loaded USING (file_id, column_name)
GROUP BY ALL
