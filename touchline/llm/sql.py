"""DuckDB equivalents of the queries expressible in SQL. They compare all pairs, so they only suit small tables."""

NEAR_DUPLICATE_TEXTS = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[place:place + 4], ' ') FOR place IN range(1, greatest(len(words) - 3, 2))])
            AS shingle
    FROM words WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id
FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""

_FINITE_VECTORS = """
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE
usable AS MATERIALIZED (SELECT * FROM ({_FINITE_VECTORS}) WHERE len([x FOR x IN vector IF x != 0]) > 0),
links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y ON x.label = y.label AND len(x.vector) = len(y.vector)
    WHERE x.vec_id != y.vec_id AND list_cosine_similarity(x.vector, y.vector) >= 0.93),
reachable(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, b FROM reachable JOIN links ON a = other)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reachable GROUP BY vec_id
"""

NEAREST_EMBEDDINGS = f"""
WITH
scaled AS MATERIALIZED (SELECT vec_id, [floor(1024 * x) FOR x IN vector] AS vector FROM ({_FINITE_VECTORS})),
scored AS (
    SELECT asked.vec_id AS query_id, found.vec_id, CAST(list_dot_product(asked.vector, found.vector) AS BIGINT) AS score
    FROM scaled asked JOIN scaled found ON asked.vec_id != found.vec_id
    WHERE asked.vec_id % 100 = 0)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""
