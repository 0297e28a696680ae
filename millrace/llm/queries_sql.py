"""What some runs of :mod:`millrace.llm.queries` return, in DuckDB's SQL and without any pruning."""

from string import ascii_lowercase, ascii_uppercase

_SPLIT_CTE = rf"""split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents)"""

NEAR_DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE {_SPLIT_CTE},
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n - 4, 1)),
sets AS (
    SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY 1),
held AS (FROM shingles JOIN sets USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id
FROM sets JOIN reach USING (doc_id) GROUP BY ALL"""

# Each term's score is rounded up to a multiple of 2^-24 to match the search implementation.
MOST_SIMILAR_DOCUMENTS = f"""
WITH {_SPLIT_CTE},
corpus AS (SELECT count(*) AS n_docs, sum(len(words)) AS n_words FROM split),
postings AS (
    SELECT doc_id, size, word, count(*) AS n, count(*) OVER (PARTITION BY word) AS holders
    FROM (SELECT doc_id, len(words) AS size, unnest(words) AS word FROM split)
    GROUP BY doc_id, size, word),
weights AS (
    SELECT doc_id, word, ceil(2 ** 24 * ln(1 + (n_docs - holders + 0.5) / (holders + 0.5))
        * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * size * n_docs / n_words))) / 2 ** 24 AS weight
    FROM postings, corpus),
scores AS (
    SELECT q.doc_id AS query_id, w.doc_id, sum(n * weight) AS score
    FROM postings q JOIN weights w USING (word) WHERE q.doc_id % 20 = 0 GROUP BY ALL)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS rank,
    doc_id, score
FROM scores QUALIFY rank <= 10"""

# Bitwise CRC-32 of an id's decimal digits; 3988292384 is the reflected polynomial.
_ID_CRC32 = """xor(4294967295, list_reduce(
    flatten([[(ascii(digit) >> place) & 1::BIGINT FOR place IN range(8)]
        FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384), 4294967295))"""

# Covers only the language model score columns that are independent of word order.
UNIGRAM_SCORES = f"""
WITH {_SPLIT_CTE},
folds AS (SELECT *, {_ID_CRC32} % 7 = 2 AS held_out FROM split),
tokens AS (SELECT doc_id, held_out, unnest(list_append(words, ' end')) AS token FROM folds),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS n_words FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (train_tokens + n_words + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, train_tokens"""
