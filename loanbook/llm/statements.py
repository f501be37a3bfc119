"""DuckDB reference implementations of the corpus queries expressible in SQL, used by tests to verify the results."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, candidate.vec_id, list_dot_product(query.vector, candidate.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS candidate ON query.vec_id <> candidate.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), places AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM places
), phrases AS (
    SELECT is_item, id, place, width, array_to_string(run[1:width], ' ') AS phrase
    FROM ahead JOIN widths ON width <= len(run)
    WHERE NOT is_item OR width = least(n_words, 10)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM phrases AS doc JOIN phrases AS item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
), totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE NOT is_item
"""
