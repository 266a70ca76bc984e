-- Each header's columns with their normalised names and declared types.
SELECT *,
    CASE
        WHEN regexp_full_match(column_name, '(minute_)?[0-9]+|count|samplecount') THEN 'bigint'
        WHEN regexp_full_match(column_name, 'average|minimum|maximum')
            OR regexp_full_match(column_name, 'percentile_average_(0|1|25|50|75|99|100)')
            OR regexp_full_match(column_name, 'averageallocatedmb(_pct(1|5|25|50|75|95|99|100))?')
            THEN 'double'
        ELSE 'string'
    END AS column_type
FROM (
    SELECT file_id, position::INT AS position,
        replace(lower(IF(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw)), ' ', '_')
            AS column_name,
        count(*) OVER (PARTITION BY file_id) AS width
    FROM (
        SELECT file_id, unnest(raws) AS raw, generate_subscripts(raws, 1) AS position
        FROM (
            SELECT *, regexp_extract_all(header_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raws
            FROM ${loadable_files}
        )
    )
)
