-- The true ten nearest neighbours of every hundredth vector, to measure recall against.
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), pairs AS (
    SELECT a.vec_id AS query_id, b.vec_id, list_distance(a.vector, b.vector) AS score
    FROM usable AS a JOIN usable AS b ON a.vec_id <> b.vec_id
    WHERE a.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank,
    vec_id, score
FROM pairs
QUALIFY rank <= 10
