SELECT line_id, file_id, reason,
    IF(reason = 'bad_number', bad_column, NULL) AS column_name,
    IF(reason = 'bad_number', bad_text, NULL) AS bad_value
FROM ${checked_lines}
WHERE reason IS NOT NULL
