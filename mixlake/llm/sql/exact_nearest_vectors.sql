-- The ten nearest embeddings of each whose id is divisible by 100, by measuring every distance.
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), measured AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_distance(q.vector, v.vector) AS score
    FROM usable q JOIN usable v ON len(q.vector) = len(v.vector) AND q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)::INTEGER AS rank, vec_id, score
FROM measured QUALIFY rank <= 10
