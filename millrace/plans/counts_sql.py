"""DuckDB reference queries for the plans in :mod:`millrace.plans.counts`."""

from millrace.plans.shared_sql import (
    CHANGES,
    COUNT_RECORDS,
    COUNTS,
    GET_AND_LIST,
    ORDER_BY_OFFSET_DESC,
    TOKENS,
)

COUNT_TABLE_QUERY = f"WITH {COUNTS} {GET_AND_LIST}"

COUNT_TABLE_MATERIALIZE = (
    f"WITH {COUNTS} SELECT word, cnt, partition_no, offset_no FROM counts"
)

COUNT_TABLE_MERGE = f"""
WITH {COUNTS},
earlier AS (
    SELECT word, cnt AS old_cnt FROM changes WHERE ts < TIMESTAMPTZ '2025-03-14 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY word {ORDER_BY_OFFSET_DESC}) = 1 AND cnt IS NOT NULL)
SELECT word, old_cnt, cnt AS new_cnt,
    CASE WHEN old_cnt IS NULL THEN 'inserted' WHEN cnt IS NULL THEN 'deleted'
        WHEN old_cnt = cnt THEN 'unchanged' ELSE 'updated' END AS change
FROM earlier FULL JOIN counts USING (word)"""

COUNT_TOPIC_IMPORT = f"""
WITH {COUNT_RECORDS} SELECT partition_no, offset_no, word, verdict, cnt FROM count_records"""

WORD_COUNT_RESTORE = f"""
WITH {COUNTS}, {TOKENS}, added AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)
SELECT word, counts.cnt AS restored_cnt, coalesce(n, 0) AS added_cnt,
    TRY_CAST(coalesce(counts.cnt, 0)::HUGEINT + coalesce(n, 0) AS BIGINT) AS cnt
FROM counts FULL JOIN added USING (word)"""

TABLE_LOOKUP = f"""
WITH {COUNTS}
SELECT DISTINCT lookup_id, word, cnt FROM word_lookups LEFT JOIN counts USING (word)"""

COUNT_LOOKUP_AS_OF = f"""
WITH {CHANGES},
history AS (
    SELECT DISTINCT word, ts,
        max(struct_pack(offset_no, partition_no, cnt, ts))
            OVER (PARTITION BY word ORDER BY ts) AS winner
    FROM changes)
SELECT DISTINCT lookup_id, l.word, winner.cnt AS cnt, winner.ts AS updated_at
FROM word_lookups l ASOF LEFT JOIN history h ON h.word = l.word AND h.ts <= l.asked_at"""

COUNT_CHANGELOG_AUDIT = f"""
WITH {CHANGES},
steps AS (
    SELECT word, cnt,
        cnt::HUGEINT - lag(cnt) OVER (PARTITION BY word ORDER BY offset_no, partition_no) AS rise
    FROM changes)
SELECT word, count(cnt) AS n_counts, count(*) - count(cnt) AS n_deletes,
    count(*) FILTER (rise = 1) AS n_steps, count(*) FILTER (rise > 1) AS n_jumps,
    count(*) FILTER (rise = 0) AS n_repeats, count(*) FILTER (rise < 0) AS n_drops
FROM steps GROUP BY word"""
