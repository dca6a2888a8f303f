"""Independent DuckDB SQL reference implementations of selected ``queries``, used in tests."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank,
           vec_id, score
    FROM scores
    QUALIFY rank <= 5
"""

NEAR_DUPLICATE_CLASSES = f"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all({_LOWER_CASE}, {_WORD}) AS words FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id,
               unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM split
        WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id)
        GROUP BY ALL
    ), sized AS (
        FROM shingles JOIN sizes USING (doc_id)
    ), links AS (
        SELECT a.doc_id AS source, b.doc_id AS target
        FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
    ), reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION
        SELECT doc_id, target FROM reached JOIN links ON other = source
    )
    SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM reached JOIN sizes USING (doc_id)
    GROUP BY doc_id, n_shingles
"""

REMOVED_REPEATS = f"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(text, {_WORD}) AS words FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
    ), windows AS (
        SELECT *, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS ahead
        FROM placed
    ), counted AS (
        SELECT *, len(ahead) = 35 AND count(*) OVER (PARTITION BY ahead) > 1 AS repeats FROM windows
    ), marked AS (
        SELECT *, bool_or(repeats) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
        FROM counted
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
               AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id)
    GROUP BY doc_id
"""

# DuckDB has no built-in ``crc32``, so the caller must register one.
UNIGRAM_SCORES = f"""
    WITH tokens AS (
        SELECT doc_id, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out,
               unnest(regexp_extract_all(coalesce({_LOWER_CASE}, ''), {_WORD}) || [' ']) AS token
        FROM documents
    ), counts AS (
        SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY ALL
    )
    SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
           (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
           sum(log10((coalesce(seen, 0) + 0.5::DOUBLE)
                     / (SELECT sum(seen) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
    FROM tokens LEFT JOIN counts USING (token)
    GROUP BY doc_id, held_out
"""
