"""Brute-force DuckDB reference queries that reproduce the vector jobs by comparing all pairs."""

_FINITE_EMBEDDINGS = """
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
"""

COSINE_GROUPS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    FROM ({_FINITE_EMBEDDINGS}) WHERE len([x FOR x IN v IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.93
), reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id,
       min(origin) = vec_id AS kept
FROM reached GROUP BY vec_id
"""

TOP_K_INNER_PRODUCTS = f"""
WITH quantized AS MATERIALIZED (
    SELECT vec_id, [floor(256 * x) FOR x IN v] AS v FROM ({_FINITE_EMBEDDINGS})
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM quantized q JOIN quantized c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""
