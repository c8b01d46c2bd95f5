"""DuckDB reference queries for the results that can be expressed in SQL.

The queries read a ``documents`` view, whose doc_id must be unique. DuckDB has no built-in
``crc32``, so it must be registered on the connection.
"""

EXACT_DUPLICATES = r"""
WITH digests AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER equal_texts AS keep_id,
       count(*) OVER equal_texts AS group_size,
       doc_id = min(doc_id) OVER equal_texts AS kept,
       text_sha256
FROM digests
WINDOW equal_texts AS (PARTITION BY text_sha256)
"""

# Language model score columns that do not depend on the n-gram model.
UNIGRAM_SCORES = r"""
WITH lowered AS (
    SELECT doc_id,
           crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text
    FROM documents
), tokens AS (
    SELECT doc_id, held_out,
           unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM lowered
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id,
       held_out,
       count(*) AS n_tokens,
       count(n) AS n_known,
       (SELECT sum(n)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (SELECT sum(n) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

# Text counts used by the quality heuristics to reject a text before the perplexity check.
TEXT_COUNTS = r"""
WITH texts AS (
    SELECT doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]') AS symbols,
           regexp_extract_all(coalesce(text, ''), '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
           ) AS five
    FROM words
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeats)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(symbols) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""
