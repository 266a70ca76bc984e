-- Groups of documents with a Jaccard similarity of 0.9, from all pairs that share a shingle.
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id,
        list_distinct([
            array_to_string(words[n:n + 2], ' ')
            FOR n IN generate_series(1, greatest(len(words) - 2, sign(len(words))))
        ]) AS shingles
    FROM (
        SELECT doc_id,
            regexp_extract_all(
                translate(
                    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
                ),
                '[^\x20\x09-\x0D]+'
            ) AS words
        FROM documents
    )
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM entries AS a JOIN entries AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY ALL) USING (doc_id)
