"""DuckDB reference queries for the pipelines in :mod:`millrace.plans.words`."""

from millrace.plans.shared_sql import (
    ORDER_BY_SEND_TIME,
    COUNTS,
    GET_AND_LIST,
    TOKENS,
    WORDS,
    day,
    floor_time,
    split,
    text,
)

WORD_COUNT = f"""
SELECT word, count(*) AS cnt FROM {split("(SELECT text AS line FROM documents)")} GROUP BY word"""

WORD_COUNT_STREAM = f"""
WITH {TOKENS}
SELECT word, count(*) AS cnt, printf('%016X', count(*)) AS value_hex FROM tokens GROUP BY word"""

WORD_COUNT_STORE_QUERY = f"""
WITH {TOKENS}, counts AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word)
{GET_AND_LIST}"""

TOKENIZE = f"WITH {TOKENS} SELECT partition_no, offset_no, word_no, word FROM tokens"

COUNT_BY_KEY = f"""
SELECT key_text, count(*) AS cnt
FROM (SELECT {text("msg_key")} AS key_text FROM text_lines WHERE msg_value IS NOT NULL)
WHERE key_text IS NOT NULL GROUP BY key_text"""

WORD_COUNT_CHANGELOG = f"""
WITH {TOKENS}
SELECT partition_no, offset_no, word_no, word,
    row_number() OVER (PARTITION BY word {ORDER_BY_SEND_TIME}, word_no) AS cnt
FROM tokens"""

WORD_COUNT_CHANGELOG_STREAM = f"""
WITH {TOKENS} SELECT word, row_number() OVER (PARTITION BY word) AS cnt FROM tokens"""

WORD_COUNT_HOURLY_STREAM = f"""
WITH {WORDS}
SELECT {floor_time("ts", "hour")} AS hour_start, word, count(*) AS cnt FROM words GROUP BY ALL"""

LINE_ENRICH_STREAM = f"""
WITH {WORDS}, {COUNTS},
found AS (
    SELECT w.partition_no, w.offset_no, word, cnt FROM words w LEFT JOIN counts USING (word))
SELECT partition_no, offset_no, count(word)::INTEGER AS n_words, count(cnt)::INTEGER AS n_known,
    first(word ORDER BY cnt, word) FILTER (cnt IS NOT NULL) AS rarest_word, min(cnt) AS rarest_cnt
FROM text_lines LEFT JOIN found USING (partition_no, offset_no)
GROUP BY partition_no, offset_no"""

_DAILY_COUNTS = f"""{WORDS},
daily AS (SELECT {day("ts")} AS day, word, count(*) AS cnt FROM words GROUP BY ALL)"""

TOP_WORDS_DAILY = f"""
WITH {_DAILY_COUNTS}
SELECT d.day, row_number() OVER (PARTITION BY d.day ORDER BY d.cnt DESC, d.word)::INTEGER AS place,
    d.word, d.cnt, coalesce(p.cnt, 0) AS previous_cnt
FROM daily d LEFT JOIN daily p ON p.word = d.word AND p.day = d.day - 1
QUALIFY place <= 20"""

VOCABULARY_GROWTH = f"""
WITH {_DAILY_COUNTS}, debuts AS (SELECT min(day) AS debut FROM daily GROUP BY word)
SELECT day, sum(cnt)::BIGINT AS n_words, count(*) AS n_distinct,
    (SELECT count(*) FROM debuts WHERE debut = day) AS n_new,
    (SELECT count(*) FROM debuts WHERE debut <= day) AS n_stored
FROM daily GROUP BY day"""
