WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM embeddings
    WHERE list_count(embedding) = len(embedding) AND isfinite(list_sum(embedding::DOUBLE[]))
), scores AS (
    SELECT asking.vec_id AS query_id, found.vec_id, sum(asking.value * found.value)::BIGINT AS score
    FROM components AS asking JOIN components AS found USING (dimension)
    WHERE asking.vec_id % 50 = 0 AND found.vec_id <> asking.vec_id
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
