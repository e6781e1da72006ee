-- For every hundredth embedding, the ten whose signs differ from its own in the fewest places.
WITH codes AS (
    SELECT vec_id,
           array_to_string([(x > 0 AND NOT isnan(x)) IS TRUE FOR x IN embedding]::INT[], '')::BIT
               AS code
    FROM embeddings WHERE embedding IS NOT NULL)
SELECT query.vec_id AS query_id,
       row_number() OVER (PARTITION BY query.vec_id
           ORDER BY bit_count(xor(query.code, other.code)), other.vec_id)::INT AS rank,
       other.vec_id AS neighbor_id,
       bit_count(xor(query.code, other.code))::BIGINT AS distance
FROM codes query, codes other
WHERE query.vec_id % 100 = 0
QUALIFY rank <= 10
