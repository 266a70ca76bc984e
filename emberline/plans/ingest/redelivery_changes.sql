WITH pairs AS (
    SELECT table_name, file_id,
        lag(file_id) OVER (PARTITION BY table_name ORDER BY delivered_at, file_id)
            AS previous_file_id
    FROM ${loadable_files}
    QUALIFY previous_file_id IS NOT NULL
), contents AS (
    SELECT line_id,
        list(
            (column_name, IF(column_type = 'string', text, (TRY_CAST(text AS DOUBLE) + 0)::VARCHAR))
            ORDER BY column_name
        ) AS content
    FROM ${line_fields}
    WHERE text <> '' AND file_id IN (SELECT unnest([file_id, previous_file_id]) FROM pairs)
    GROUP BY line_id
), keyed AS (
    SELECT file_id AS source, [named['hashapp'], named['hashfunction']] AS key,
        list(content ORDER BY content) AS lines
    FROM ${checked_lines} LEFT JOIN contents USING (line_id)
    WHERE reason IS NULL
    GROUP BY source, key
), compared AS (
    SELECT file_id, key,
        any_value(lines) FILTER (source = previous_file_id) AS old,
        any_value(lines) FILTER (source = file_id) AS new
    FROM pairs JOIN keyed ON source IN (file_id, previous_file_id)
    GROUP BY file_id, key
)
SELECT file_id, table_name, previous_file_id,
    count(key) FILTER (old IS NULL) AS n_added,
    count(key) FILTER (new IS NULL) AS n_withdrawn,
    count(key) FILTER (old <> new) AS n_corrected,
    count(key) FILTER (old = new) AS n_unchanged
FROM pairs LEFT JOIN compared USING (file_id)
GROUP BY ALL
