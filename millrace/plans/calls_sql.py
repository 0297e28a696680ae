"""DuckDB reference queries for the plans in :mod:`millrace.plans.calls`."""

from string import ascii_lowercase, ascii_uppercase

from millrace.plans.shared_sql import (
    ORDER_BY_SEND_TIME,
    CALLS,
    MATCHED_CALLS,
    COMMITTED_OFFSETS,
    REQUESTS,
    day,
    percentile,
)

REQUEST_SEND = """
SELECT DISTINCT message_id, topic, NULL::VARCHAR AS key_text, body AS value_text,
    coalesce(return_topic, 'NO') AS return_topic, 1 AS n_headers
FROM outbox_messages WHERE topic IS NOT NULL AND wants_reply IS NOT TRUE"""


def _build_service_query(reply_expr: str) -> str:
    return f"""
    WITH {REQUESTS}
    SELECT topic, partition_no, offset_no, destination AS reply_topic, {reply_expr} AS reply_text,
        correlation_id
    FROM requests WHERE destination IS NOT NULL AND msg_value IS NOT NULL"""


REQUEST_WORKER_SERVICE = _build_service_query(
    f"translate(value_text, '{ascii_lowercase}', '{ascii_uppercase}')"
)

PROCESS_STRINGS = _build_service_query("nfc_normalize(value_text)")

HANDLER_FAILURE_STOP = f"""
WITH {REQUESTS},
walked AS (
    SELECT *, NOT bool_or(coalesce(octet_length(msg_value), 0) > 4096)
        OVER (PARTITION BY topic, partition_no ORDER BY offset_no) AS handled
    FROM requests)
SELECT topic, partition_no, count(*) FILTER (handled) AS n_handled,
    count(destination) FILTER (handled AND msg_value IS NOT NULL) AS n_replies,
    min(offset_no) FILTER (NOT handled) AS failed_offset,
    max(offset_no) FILTER (handled) + 1 AS next_offset, count(*) FILTER (NOT handled) AS n_waiting
FROM walked GROUP BY topic, partition_no"""

REQUEST_DEAD_LETTERS = f"""
WITH {REQUESTS}, sized AS (SELECT *, octet_length(msg_value)::INTEGER AS n_bytes FROM requests)
SELECT topic, partition_no, offset_no, if(n_bytes > 4096, topic || '_dead', destination) AS sent_to,
    n_bytes, correlation_id, if(n_bytes > 4096, 'request too long', NULL) AS error
FROM sized WHERE n_bytes IS NOT NULL AND sent_to IS NOT NULL"""

HEADER_LAST = f"""
WITH {REQUESTS}
SELECT topic, partition_no, offset_no, return_topic, correlation_id, destination FROM requests"""

REPLY_MATCH = f"""
WITH {MATCHED_CALLS}
SELECT topic, partition_no, offset_no, correlation_id, return_topic,
    replied_at IS NOT NULL AS answered, reply_text, replied_at
FROM matched"""

REPLY_MATCH_STREAM = f"""
WITH {CALLS}
SELECT c.topic, c.partition_no, c.offset_no, c.correlation_id,
    if(a.ts IS NULL, 'timed_out', 'answered') AS outcome, a.reply_text, a.ts AS replied_at
FROM calls c LEFT JOIN answers a
    ON a.return_topic = c.return_topic AND a.correlation_id = c.correlation_id
    AND abs(epoch_us(a.ts) - epoch_us(c.ts)) <= 60000000
QUALIFY row_number() OVER (
    PARTITION BY c.topic, c.partition_no, c.offset_no
    ORDER BY a.ts, a.partition_no, a.offset_no) = 1"""

REQUEST_DELIVERY_AUDIT = f"""
WITH {CALLS}, {COMMITTED_OFFSETS},
judged AS (
    SELECT topic, partition_no, offset_no,
        (SELECT min(committed_at) FROM reader_commits m
            WHERE (m.group_name, m.topic, m.partition_no) = own AND next_offset > offset_no
        ) AS first_committed_at,
        EXISTS (FROM places p
            WHERE (p.group_name, p.topic, p.partition_no) = own AND next_offset > offset_no
        ) AS covered,
        EXISTS (FROM answers a
            WHERE a.return_topic = c.return_topic AND a.correlation_id = c.correlation_id
        ) AS answered
    FROM (SELECT *, (topic || '_group', topic, partition_no) AS own FROM calls) c)
SELECT * EXCLUDE (covered, answered),
    if(covered, if(answered, 'done', 'no_reply'), if(answered, 'will_repeat', 'waiting')) AS verdict
FROM judged"""

REQUEST_RETRY = f"""
WITH {CALLS}
SELECT topic, return_topic, correlation_id, count(*) OVER attempts AS n_attempts,
    ts AS last_sent_at, value_text AS request_text
FROM calls ANTI JOIN answers USING (return_topic, correlation_id)
WINDOW attempts AS (PARTITION BY topic, return_topic, correlation_id)
QUALIFY row_number() OVER (attempts {ORDER_BY_SEND_TIME}) = n_attempts
    AND ts + INTERVAL 5 MINUTES <= (SELECT max(ts) FROM rpc_requests)"""

REPLY_AUDIT = f"""
WITH {CALLS}
SELECT return_topic AS topic, partition_no, offset_no, correlation_id, CASE
    WHEN correlation_id IS NULL THEN 'uncorrelated'
    WHEN correlation_id NOT IN (SELECT correlation_id FROM calls) THEN 'orphan'
    WHEN NOT EXISTS (
        FROM calls c WHERE c.correlation_id = a.correlation_id AND c.return_topic = a.return_topic
    ) THEN 'misrouted'
    WHEN row_number() OVER (PARTITION BY return_topic, correlation_id {ORDER_BY_SEND_TIME}) = 1 THEN 'used'
    ELSE 'duplicate' END AS verdict
FROM answers a"""

CORRELATION_ID_REUSE = f"""
WITH {CALLS}
SELECT correlation_id, return_topic, count(*) AS n_calls,
    count(DISTINCT (topic, ts, msg_value)) AS n_requests, min(ts) AS first_at, max(ts) AS last_at
FROM calls GROUP BY correlation_id, return_topic HAVING n_requests > 1"""

SERVICE_LATENCY_REPORT = f"""
WITH {MATCHED_CALLS}
SELECT topic, {day("ts")} AS day, count(*) AS n_calls, count(latency) AS n_answered,
    {percentile("latency", 50)} AS p50_ms, {percentile("latency", 95)} AS p95_ms,
    max(latency) AS max_ms
FROM matched GROUP BY 1, 2"""

REPLY_LATENCY_MODEL = f"""
WITH {MATCHED_CALLS},
training AS (
    SELECT topic, latency, coalesce(octet_length(msg_value), 0) AS size
    FROM matched WHERE latency BETWEEN 0 AND 60000),
fitted AS (
    SELECT topic, regr_intercept(latency, size) AS base_ms, regr_slope(latency, size) AS ms_per_byte
    FROM training GROUP BY topic HAVING count(DISTINCT size) >= 3)
SELECT topic, count(*) AS n_calls, base_ms, ms_per_byte,
    sqrt(avg((latency - base_ms - ms_per_byte * size) ** 2)) AS rmse_ms
FROM training LEFT JOIN fitted USING (topic) GROUP BY topic, base_ms, ms_per_byte"""

CALLS_IN_FLIGHT = f"""
WITH {MATCHED_CALLS},
waits AS (
    SELECT topic, ts, least(replied_at, ts + INTERVAL 5 MINUTES) AS until
    FROM matched WHERE replied_at IS NULL OR replied_at > ts),
levels AS (
    SELECT i.topic, i.ts, count(*) AS waiting
    FROM (SELECT DISTINCT topic, ts FROM waits) i
    JOIN waits w ON w.topic = i.topic AND w.ts <= i.ts AND i.ts < w.until
    GROUP BY i.topic, i.ts)
SELECT topic, {day("ts")} AS day, max(waiting) AS peak,
    first(ts ORDER BY waiting DESC, ts) AS peak_at
FROM levels GROUP BY 1, 2"""
