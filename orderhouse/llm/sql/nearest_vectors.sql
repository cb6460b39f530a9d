WITH usable AS (
    SELECT vec_id, [CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT asked.vec_id AS query_id,
           other.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.weights, other.weights)]), 0)
               AS score
    FROM usable AS asked
    JOIN usable AS other ON other.vec_id != asked.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id,
       CAST(score AS BIGINT) AS score
FROM scored
QUALIFY rank <= 5
