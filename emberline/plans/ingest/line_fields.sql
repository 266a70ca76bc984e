-- Every field of every non-empty line, beside its header column; a surplus field has none.
SELECT *,
    regexp_full_match(text, '[+-]?[0-9]+') AND TRY_CAST(text AS BIGINT) IS NOT NULL AS is_bigint,
    regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND coalesce(isfinite(TRY_CAST(text AS DOUBLE)), false) AS is_double
FROM (
    SELECT file_id, line_id, position,
        IF(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw) AS text
    FROM (
        SELECT file_id, line_id, unnest(raws) AS raw, generate_subscripts(raws, 1) AS position
        FROM (
            SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raws
            FROM trace_lines
            WHERE line_text <> '' AND file_id IN (SELECT file_id FROM ${loadable_files})
        )
    )
)
LEFT JOIN ${header_columns} USING (file_id, position)
