-- Each document's strong secrets by kind, and the digest of their whole matches' spans.
WITH kinds(kind_no, kind, pattern, min_length) AS (
    VALUES
        (1, 'assign', '(?:[pP][aA][sS][sS][wW](?:[oO][rR])?[dD]|[sS][eE][cC][rR][eE][tT]'
            || '|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])'
            || '["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 12),
        (2, 'access', '(AKIA[A-Z0-9]+)', 18),
        (3, 'hex', '([0-9a-f]{16,})', 16)
), stretches AS (
    -- A stretch runs from the end of one match to the end of the next.
    SELECT doc_id, kind_no, kind, min_length, generate_subscripts(whole, 1) AS number,
        length(unnest(whole)) AS covered, length(unnest(matched)) AS width,
        length(unnest(value)) AS value_width
    FROM (
        SELECT *, regexp_extract_all(text, '(?s).*?(' || pattern || ')', 0) AS whole,
            regexp_extract_all(text, pattern, 0) AS matched,
            regexp_extract_all(text, pattern, 1) AS value
        FROM documents, kinds
    )
), spans AS (
    SELECT *, sum(covered) OVER (PARTITION BY doc_id, kind ORDER BY number) AS stop
    FROM stretches
    QUALIFY value_width >= min_length
)
SELECT doc_id,
    count(*) FILTER (kind = 'assign') AS n_assign,
    count(*) FILTER (kind = 'access') AS n_access,
    count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(
        string_agg(concat_ws(':', kind, stop - width, stop), ',' ORDER BY stop - width, kind_no), ''
    )) AS base_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
