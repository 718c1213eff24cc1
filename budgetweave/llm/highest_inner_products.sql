WITH quantized AS (
    SELECT vec_id, list_transform(min(embedding), lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(embedding) > 0
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    GROUP BY vec_id
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
           list_dot_product(asking.vector, other.vector)::BIGINT AS score
    FROM quantized AS asking
    JOIN quantized AS other ON len(asking.vector) = len(other.vector)
    WHERE asking.vec_id % 100 = 0 AND other.vec_id <> asking.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
