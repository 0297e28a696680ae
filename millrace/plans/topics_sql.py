"""DuckDB reference queries for the pipelines in :mod:`millrace.plans.topics`."""

from millrace.plans.shared_sql import COMMITTED_OFFSETS, REQUESTS, text
from millrace.plans.topics import PROFILED_TABLES

_KEY_VALUE_AS_TEXT = f"{text('msg_key')} AS key_text, {text('msg_value')} AS value_text"

MESSAGE_PUBLISH = """
SELECT 'first_topic' AS topic, NULL::VARCHAR AS key_text, body AS value_text,
    strlen(body)::INTEGER AS n_bytes
FROM (SELECT DISTINCT * FROM outbox_messages)"""

MESSAGE_CONSUME = (
    f"SELECT partition_no, offset_no, {_KEY_VALUE_AS_TEXT} FROM text_lines"
)

TOPIC_SUBSCRIBE = f"""
SELECT topic, partition_no, offset_no, ts, {_KEY_VALUE_AS_TEXT},
    coalesce(len(headers), 0)::INTEGER AS n_headers
FROM rpc_requests WHERE topic IN ('svc-quote', 'svc-ledger', 'svc-absent')"""

TOPIC_RESUME = f"""
WITH {COMMITTED_OFFSETS}, own AS (SELECT * FROM places WHERE group_name = topic || '_group')
SELECT topic, partition_no, offset_no, {text("msg_value")} AS value_text,
    next_offset AS resumed_from
FROM rpc_requests LEFT JOIN own USING (topic, partition_no)
WHERE next_offset IS NULL OR offset_no >= next_offset"""

TOPIC_MIGRATE = f"""
WITH {COMMITTED_OFFSETS}
SELECT 'record' AS kind, NULL::VARCHAR AS group_name, topic, partition_no, offset_no AS old_offset,
    row_number() OVER (PARTITION BY topic, partition_no ORDER BY offset_no) - 1 AS new_offset
FROM rpc_requests
UNION ALL
SELECT 'commit', group_name, topic, partition_no, next_offset, (
    SELECT count(*) FROM rpc_requests r
    WHERE r.topic = p.topic AND r.partition_no = p.partition_no AND offset_no < next_offset)
FROM places p"""

READER_OFFSET_RESET = f"""
WITH {COMMITTED_OFFSETS},
own AS (
    SELECT topic, partition_no, next_offset AS committed_offset
    FROM places WHERE group_name = topic || '_group'),
placed AS (
    SELECT *, coalesce(
        min(offset_no) FILTER (ts >= TIMESTAMPTZ '2025-03-12 00:00:00+00') OVER whole,
        max(offset_no) OVER whole + 1) AS next_offset
    FROM rpc_requests LEFT JOIN own USING (topic, partition_no)
    WINDOW whole AS (PARTITION BY topic, partition_no))
SELECT topic, partition_no, committed_offset, next_offset,
    count(*) FILTER (offset_no >= next_offset AND offset_no < committed_offset) AS n_redelivered,
    count(*) FILTER (offset_no < next_offset AND (offset_no < committed_offset) IS NOT TRUE)
        AS n_skipped
FROM placed GROUP BY ALL"""

TAP_METRICS = """
SELECT count(*) AS n_records, count(*) - count(msg_value) AS n_null_values,
    count(*) FILTER (len(headers) > 0) AS n_with_headers,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM task_replies"""

WORKER_FANOUT = f"""
SELECT partition_no, offset_no,
    unnest((SELECT list(worker) FROM worker_roster WHERE enabled)) AS worker,
    {text("msg_key")} AS key_text, octet_length(msg_value)::INTEGER AS n_bytes
FROM task_statuses"""

CHANGELOG_COMPACTION = f"""
SELECT partition_no, offset_no, ts, {_KEY_VALUE_AS_TEXT}, count(*) OVER same_key - 1 AS n_dropped
FROM task_statuses WHERE msg_key IS NOT NULL
WINDOW same_key AS (PARTITION BY partition_no, msg_key)
QUALIFY offset_no = max(offset_no) OVER same_key"""

REQUEST_RESEND_REMOVAL = """
SELECT topic, partition_no, offset_no, ts, count(*) OVER copies AS n_copies
FROM rpc_requests
WINDOW copies AS (PARTITION BY topic, ts, msg_key, msg_value, coalesce(headers, []))
QUALIFY row_number() OVER (copies ORDER BY offset_no, partition_no) = 1"""

_ALL_RECORDS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, * FROM {name}" for name in PROFILED_TABLES
)

PARTITION_PROFILE = f"""
WITH walked AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, topic) AS in_topic,
        max(ts) OVER (PARTITION BY table_name, topic, partition_no ORDER BY offset_no) AS newest
    FROM ({_ALL_RECORDS}))
SELECT table_name, topic, partition_no, count(*) AS n_records,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    max(offset_no) - min(offset_no) + 1 - count(*) AS n_missing,
    count(*) FILTER (epoch_us(newest) - epoch_us(ts) > 60000000) AS n_late,
    count(*) / any_value(in_topic) AS share
FROM walked GROUP BY table_name, topic, partition_no"""

CONSUMER_LAG = f"""
WITH {COMMITTED_OFFSETS}, readers AS (SELECT DISTINCT group_name, topic FROM reader_commits),
seen AS (
    SELECT *, next_offset IS NULL OR offset_no >= next_offset AS waits
    FROM readers JOIN rpc_requests USING (topic)
    LEFT JOIN places USING (group_name, topic, partition_no))
SELECT group_name, topic, partition_no, next_offset AS committed_offset,
    max(offset_no) + 1 AS end_offset, count(*) FILTER (waits) AS n_waiting,
    min(ts) FILTER (waits) AS oldest_waiting_at
FROM seen GROUP BY group_name, topic, partition_no, next_offset"""

COMMIT_REWINDS = """
WITH rewinds AS (
    SELECT group_name, topic, partition_no, committed_at,
        lag(next_offset) OVER in_order AS from_offset, next_offset AS to_offset
    FROM reader_commits
    WINDOW in_order AS (
        PARTITION BY group_name, topic, partition_no ORDER BY committed_at, next_offset)
    QUALIFY to_offset < from_offset)
SELECT w.*, count(r.offset_no) AS n_redelivered
FROM rewinds w LEFT JOIN rpc_requests r ON r.topic = w.topic AND r.partition_no = w.partition_no
    AND r.offset_no >= to_offset AND r.offset_no < from_offset
GROUP BY ALL"""

KEY_PARTITION_DRIFT = f"""
SELECT topic, key_text, count(DISTINCT partition_no) AS n_partitions, count(*) AS n_records,
    last(partition_no ORDER BY offset_no, partition_no) AS winning_partition,
    last(partition_no ORDER BY ts, partition_no) AS newest_partition,
    winning_partition <> newest_partition AS misleads
FROM (
    SELECT *, {text("msg_key")} AS key_text FROM (FROM count_updates UNION ALL FROM task_statuses))
WHERE key_text IS NOT NULL GROUP BY topic, key_text HAVING n_partitions > 1"""

TOPIC_FLOW_REACH = f"""
WITH RECURSIVE {REQUESTS},
links AS (
    SELECT DISTINCT topic, destination FROM requests
    WHERE NOT starts_with(destination, 'rpc-replies-')),
walks(from_topic, to_topic, hops) AS (
    SELECT topic, destination, 1 FROM links
    UNION
    SELECT from_topic, destination, hops + 1 FROM walks JOIN links ON topic = to_topic
    WHERE hops < (SELECT count(DISTINCT topic) FROM links))
SELECT from_topic, to_topic, min(hops) AS hops,
    EXISTS (FROM walks b WHERE b.from_topic = w.to_topic AND b.to_topic = w.from_topic) AS in_loop
FROM walks w GROUP BY from_topic, to_topic"""

REPLY_TOPIC_CLEANUP = f"""
WITH {REQUESTS},
uses AS (
    SELECT return_topic AS reply_topic, ts, false AS is_reply, 0 AS n_bytes FROM requests
    UNION ALL SELECT topic, ts, true, coalesce(octet_length(msg_value), 0) FROM rpc_replies)
SELECT reply_topic, count(*) FILTER (NOT is_reply) AS n_requests,
    count(*) FILTER (is_reply) AS n_replies, sum(n_bytes)::BIGINT AS reply_bytes,
    max(ts) AS last_used_at,
    max(ts) + INTERVAL 24 HOURS <= (SELECT max(ts) FROM uses) AS removable
FROM uses WHERE starts_with(reply_topic, 'rpc-replies-') GROUP BY reply_topic"""
