"""DuckDB reference queries for the parts of the corpus jobs that can be expressed in SQL."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""

_LOWERCASE_TEXT_SQL = """translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    )"""

LICENSE_BASE_PHRASES = rf"""
WITH files AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM files
), places AS (
    SELECT doc_id, place, CASE
        WHEN [word, lead(word) OVER ahead] = ['cc', 'by'] THEN 'cc-by'
        WHEN [word, lead(word) OVER ahead, lead(word, 2) OVER ahead]
            = ['general', 'public', 'license'] THEN 'gpl'
        WHEN [word, lead(word) OVER ahead, lead(word, 2) OVER ahead]
            = ['all', 'rights', 'reserved'] THEN 'reserved'
    END AS label
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, len(any_value(words))::BIGINT AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM files LEFT JOIN (SELECT * FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id
"""

# Also requires a ``training`` table with the ids of the documents used for word counts.
UNIGRAM_SCORES = rf"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+'), ''))
        AS word
    FROM documents
), counts AS (
    SELECT word, count(*) AS seen FROM tokens JOIN training USING (doc_id) GROUP BY word
)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT sum(seen) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5) / (SELECT sum(seen + 0.5) + 0.5 FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (word)
GROUP BY doc_id
"""
