"""DuckDB reference queries for the pipelines in :mod:`millrace.plans.tasks`."""

from millrace.plans.shared_sql import (
    ORDER_BY_SEND_TIME,
    ORDER_BY_OFFSET_DESC,
    REPLIES,
    STATUSES,
    TASKS,
    day,
    decode_json_topic,
    field,
    floor_time,
    header,
    millis_between,
    percentile,
    text,
)

_INPUTS = decode_json_topic("task_inputs")
_STATUS_RECORDS = decode_json_topic("task_statuses")

TASK_STATE_REWRITE = f"""
SELECT partition_no, offset_no, {text("msg_key")} AS key_text, id, action,
    if(verdict = 'ok', 'Changed', NULL) AS state, worker
FROM {_INPUTS} WHERE verdict <> 'malformed'"""

TASK_ID_STATE_LIST = f"""
SELECT partition_no, offset_no, id, state FROM {_INPUTS} WHERE verdict <> 'malformed'"""

STATUS_HISTORY_LIST = f"""
SELECT partition_no, offset_no, id, state FROM {_STATUS_RECORDS} WHERE verdict <> 'malformed'"""

TASK_JSON_DECODE = f"""
SELECT partition_no, offset_no, verdict, id, action, state, worker FROM {_INPUTS}"""

TASK_FIELD_PROFILE = f"""
WITH fields AS (
    SELECT partition_no, offset_no, ts, unnest(json_keys(document)) AS field_name,
        unnest(json_type(document, '$.*')) AS kind,
        generate_subscripts(json_keys(document), 1) AS place
    FROM {_INPUTS}),
lasts AS (
    SELECT *, CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type
    FROM fields QUALIFY place = max(place) OVER (PARTITION BY partition_no, offset_no, field_name))
SELECT field_name, json_type, count(*) AS n_records, min(ts) AS first_at, max(ts) AS last_at,
    field_name IN ('id', 'action', 'state', 'worker') AS known
FROM lasts GROUP BY field_name, json_type"""

TASK_WORKER_SERVICE = f"""
SELECT partition_no, offset_no, unnest(['1', '2']) AS worker, id, action, 'OK' AS state,
    topic || '_return' AS reply_topic, {header("correlation_id")} AS correlation_id
FROM {_STATUS_RECORDS} s WHERE s.state = 'INITIAL'"""

TYPED_HANDLER_APPLY = f"""
SELECT partition_no, offset_no, topic || '_return' AS reply_topic, id,
    len(tasks)::INTEGER AS n_total,
    len(list_filter(tasks, lambda task: {field("task", "state")} = 'OK'))::INTEGER AS n_ok,
    {header("correlation_id")} AS correlation_id
FROM {_STATUS_RECORDS} WHERE len(tasks) > 0"""

PROCESS_TYPED = f"""
SELECT partition_no, offset_no, topic || '_return' AS reply_topic, id, concat_ws(',',
    if(id IS NULL, 'id', NULL), if(action IS NULL, 'action', NULL), if(state IS NULL, 'state', NULL)
) AS missing
FROM {_INPUTS} WHERE verdict = 'ok' AND missing <> ''"""

STATUS_ROLLUP_STREAM = f"""
WITH {REPLIES}
SELECT id, NULL::VARCHAR AS action, if(count(*) >= 2, 'OK', 'PENDING') AS state,
    count(*) AS n_tasks, string_agg(concat(worker, ':', r.state), ',' {ORDER_BY_SEND_TIME}) AS replies
FROM replies r GROUP BY id"""

_WORKER_STATE_EXPR = f"concat({field('task', 'worker')}, ':', {field('task', 'state')})"

STATUS_ROLLUP_RESTORE = f"""
WITH {STATUSES}, {REPLIES},
restored AS (
    SELECT id, ts AS restored_at, list_transform(tasks, lambda task: {_WORKER_STATE_EXPR}) AS entries
    FROM statuses WHERE state IN ('PENDING', 'OK')
    QUALIFY row_number() OVER (PARTITION BY id {ORDER_BY_OFFSET_DESC}) = 1),
added AS (
    SELECT id, list(concat(worker, ':', state) {ORDER_BY_SEND_TIME}) AS more
    FROM replies LEFT JOIN restored USING (id)
    WHERE restored_at IS NULL OR ts > restored_at GROUP BY id)
SELECT id, len(entries) AS n_restored, coalesce(len(more), 0) AS n_added,
    if(coalesce(n_restored, 0) + n_added >= 2, 'OK', 'PENDING') AS state,
    coalesce(array_to_string(list_concat(entries, more), ','), '') AS replies
FROM restored FULL JOIN added USING (id)"""

TASK_LIST_UNPACK = f"""
WITH lists AS (
    SELECT partition_no, offset_no, document IS NULL AS from_list, if(from_list,
        json_extract(if(try(json_type(repair)) = 'ARRAY', repair, NULL), '$[*]'), [document::JSON]
    ) AS entries FROM {_INPUTS}),
unpacked AS (
    SELECT partition_no, offset_no, generate_subscripts(entries, 1)::INTEGER AS entry_no, from_list,
        unnest(entries) AS task
    FROM lists WHERE list_has_all(['OBJECT', 'NULL'], [json_type(entry) FOR entry IN entries]))
SELECT * EXCLUDE (task), {field("task", "id")} AS id, {field("task", "action")} AS action,
    {field("task", "state")} AS state, {field("task", "worker")} AS worker
FROM unpacked WHERE json_type(task) = 'OBJECT'"""

WORKER_ANSWER_MAPS = f"""
WITH {REPLIES}
SELECT id, worker, row_number() OVER (PARTITION BY id, worker {ORDER_BY_SEND_TIME}) AS entry_no, state,
    (count(DISTINCT worker) OVER (PARTITION BY id))::INTEGER AS n_workers
FROM replies WHERE worker IS NOT NULL"""

# Assumes all replies arrive in a single batch. Replies in later batches produce separate updates.
STATUS_UPDATES_MERGED_BY_SECOND = f"""
WITH {REPLIES},
seconds AS (
    SELECT id, {floor_time("ts", "second")} AS interval_start, count(*) AS n, max(ts) AS newest
    FROM replies GROUP BY ALL)
SELECT id, interval_start, if(sum(n) OVER so_far >= 2, 'OK', 'PENDING') AS state,
    (sum(n) OVER so_far)::BIGINT AS n_tasks, newest AS last_reply_at
FROM seconds WINDOW so_far AS (PARTITION BY id ORDER BY interval_start)"""

STATUS_CHANGELOG = f"""
WITH {REPLIES}
SELECT id, row_number() OVER (PARTITION BY id {ORDER_BY_SEND_TIME}) AS n_tasks,
    if(n_tasks = 1, 'PENDING', 'OK') AS state, worker, r.state AS reply_state,
    ts, partition_no, offset_no
FROM replies r"""

SCATTER_GATHER = """
WITH ordered AS (
    SELECT coalesce(task_id, order_id::VARCHAR) AS id, coalesce(task_action, 'TEST') AS action
    FROM (SELECT DISTINCT * FROM task_orders)),
rollups AS (SELECT id, unnest(generate_series(1, 2 * count(*))) AS n FROM ordered GROUP BY id)
SELECT id, 'INITIAL' AS state, action, 0::BIGINT AS n_tasks FROM ordered
UNION ALL SELECT id, if(n = 1, 'PENDING', 'OK'), NULL, n FROM rollups"""

TASK_LOOP_REPLAY = f"""
WITH {TASKS}, answered AS (SELECT id, count(*) AS n FROM replies GROUP BY id)
SELECT id, coalesce(n, 0) AS n_old, 2 * coalesce(n_submissions, 0) AS n_new,
    n_old + n_new AS n_tasks, if(n_tasks >= 2, 'OK', 'PENDING') AS state
FROM answered FULL JOIN submitted USING (id)"""

_KEYED_STATUSES = f"""keyed AS (
    SELECT *, {text("msg_key")} AS key_text FROM {_STATUS_RECORDS}
    WHERE msg_key IS NOT NULL AND verdict <> 'malformed')"""

TASK_CURRENT_STATUS = f"""
WITH {_KEYED_STATUSES}
SELECT key_text, id, action, state, len(tasks)::INTEGER AS n_tasks, offset_no FROM keyed
QUALIFY row_number() OVER (PARTITION BY key_text {ORDER_BY_OFFSET_DESC}) = 1 AND verdict = 'ok'"""

TASK_STATE_BOARD_STREAM = f"""
WITH {_KEYED_STATUSES},
standing AS (
    SELECT state FROM keyed
    QUALIFY row_number() OVER (PARTITION BY msg_key {ORDER_BY_OFFSET_DESC}) = 1 AND verdict = 'ok')
SELECT state, count(*) AS n_tasks FROM standing GROUP BY state"""

STATUS_EXPIRY = f"""
WITH {_KEYED_STATUSES}
SELECT key_text, count(*) AS n_records, max(ts) AS last_status_at
FROM keyed GROUP BY topic, msg_key, key_text
HAVING first(state {ORDER_BY_OFFSET_DESC}) = 'OK'
    AND last_status_at + INTERVAL 168 HOURS <= (SELECT max(ts) FROM task_statuses)"""

TASK_REDISPATCH = f"""
WITH {STATUSES}, {REPLIES},
unfinished AS (
    SELECT id, action, ts FROM statuses
    WHERE state = 'INITIAL' AND id NOT IN (SELECT id FROM statuses WHERE state = 'OK')
    QUALIFY row_number() OVER (PARTITION BY id {ORDER_BY_SEND_TIME}) = 1),
owed AS (SELECT id, unnest(['1', '2']) AS worker, action, ts AS submitted_at FROM unfinished)
SELECT * FROM owed ANTI JOIN replies USING (id, worker)"""

TASK_TIMEOUT_STREAM = f"""
WITH {TASKS},
due AS (SELECT id, submitted_at, submitted_at + INTERVAL 60 SECONDS AS deadline_at FROM submitted)
SELECT id, submitted_at, deadline_at, (count(*) FILTER (ts <= deadline_at))::INTEGER AS n_in_time
FROM due LEFT JOIN replies USING (id) GROUP BY id, submitted_at, deadline_at HAVING n_in_time < 2"""

STATUS_JSON_FLATTEN = f"""
WITH entries AS (
    SELECT partition_no, offset_no, id, state,
        unnest(if(len(tasks) = 0, [0], generate_series(1, len(tasks))))::INTEGER AS entry_no,
        unnest(tasks) AS task
    FROM {_STATUS_RECORDS} WHERE verdict = 'ok')
SELECT * EXCLUDE (task), {field("task", "id")} AS entry_id,
    {field("task", "action")} AS entry_action, {field("task", "state")} AS entry_state,
    {field("task", "worker")} AS entry_worker
FROM entries"""

_REPLY_STATS = """answered AS (
    SELECT id, count(*) AS n, min(ts) AS first_reply_at, list(ts ORDER BY ts)[2] AS quorum_at
    FROM replies GROUP BY id)"""

TASK_LIFECYCLE = f"""
WITH {TASKS}, {_REPLY_STATS}
SELECT id, submitted_at, n_submissions, coalesce(n, 0) AS n_replies, first_reply_at, quorum_at,
    {millis_between("submitted_at", "quorum_at")} AS quorum_ms,
    CASE n_replies WHEN 0 THEN 'INITIAL' WHEN 1 THEN 'PENDING' ELSE 'OK' END AS state
FROM submitted LEFT JOIN answered USING (id)"""

TASK_BACKLOG_HOURLY = f"""
WITH {TASKS}, {_REPLY_STATS},
confirmed AS (SELECT id, min(ts) AS ok_at FROM statuses WHERE state = 'OK' GROUP BY id),
finishes AS (
    SELECT submitted_at, least(ok_at, quorum_at) AS done_at
    FROM submitted LEFT JOIN confirmed USING (id) LEFT JOIN answered USING (id)),
spans AS (
    SELECT {floor_time("submitted_at", "hour")} AS opened,
        {floor_time("if(done_at < submitted_at, submitted_at, done_at)", "hour")} AS closed
    FROM finishes),
active AS (SELECT opened AS hour_start FROM spans UNION SELECT closed FROM spans)
SELECT hour_start, (SELECT count(*) FROM spans WHERE opened = hour_start) AS n_submitted,
    (SELECT count(*) FROM spans WHERE closed = hour_start) AS n_finished,
    (SELECT count(*) FROM spans
        WHERE opened <= hour_start AND (closed IS NULL OR closed > hour_start)) AS n_open
FROM active WHERE hour_start IS NOT NULL"""

QUORUM_AUDIT = f"""
WITH {REPLIES}
SELECT id, count(*) AS n_replies, count(*) FILTER (r.state = 'OK') AS n_ok,
    count(DISTINCT worker) AS n_workers,
    count(DISTINCT worker) FILTER (r.state = 'OK') AS n_ok_workers,
    if(n_replies >= 2, 'OK', 'PENDING') AS state,
    if(n_ok_workers >= 2, 'OK', 'PENDING') AS strict_state
FROM replies r GROUP BY id"""

STATUS_RECONCILE = f"""
WITH {STATUSES}, {REPLIES},
published AS (
    SELECT id, state AS published_state, len(tasks) AS published_n
    FROM statuses WHERE state IN ('PENDING', 'OK')
    QUALIFY row_number() OVER (PARTITION BY id {ORDER_BY_OFFSET_DESC}) = 1),
recomputed AS (
    SELECT id, if(count(*) >= 2, 'OK', 'PENDING') AS recomputed_state, count(*) AS recomputed_n
    FROM replies GROUP BY id)
SELECT *, CASE WHEN published_n IS NULL THEN 'unpublished'
    WHEN recomputed_n IS NULL THEN 'no_replies'
    WHEN (published_state, published_n) = (recomputed_state, recomputed_n) THEN 'same'
    ELSE 'differs' END AS verdict
FROM published FULL JOIN recomputed USING (id)"""

TASK_ORPHAN_REPLIES = f"""
WITH {TASKS}
SELECT id, count(*) AS n_replies, count(DISTINCT worker) AS n_workers, min(ts) AS first_at,
    max(ts) AS last_at, id IN (SELECT id FROM statuses) AS has_status
FROM replies ANTI JOIN submitted USING (id) GROUP BY id"""

TASK_STATE_TRANSITIONS = f"""
WITH {STATUSES},
steps AS (
    SELECT id, lag(state) OVER (PARTITION BY id ORDER BY offset_no, partition_no) AS from_state,
        state AS to_state
    FROM statuses WHERE state IS NOT NULL)
SELECT from_state, to_state, count(*) AS n_transitions, count(DISTINCT id) AS n_tasks
FROM steps WHERE from_state IS NOT NULL GROUP BY from_state, to_state"""

WORKER_SCORECARD = f"""
WITH {TASKS},
answers AS (
    SELECT worker, state, {day("ts")} AS day, {millis_between("submitted_at", "ts")} AS delay
    FROM replies LEFT JOIN submitted USING (id) WHERE worker IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, worker {ORDER_BY_SEND_TIME}) = 1)
SELECT worker, day, count(*) AS n_answers,
    count(*) FILTER (state IS DISTINCT FROM 'OK') AS n_not_ok,
    {percentile("delay", 50)} AS p50_ms, {percentile("delay", 95)} AS p95_ms
FROM answers GROUP BY worker, day"""

WORKER_REPLAY_BURSTS = f"""
WITH {REPLIES},
replays AS (
    SELECT worker, id, ts FROM replies WHERE worker IS NOT NULL
    QUALIFY ts > min(ts) OVER (PARTITION BY id, worker) + INTERVAL 10 MINUTES),
gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY worker ORDER BY ts) + INTERVAL 60 SECONDS AS breaks
    FROM replays),
bursts AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY worker ORDER BY ts) AS burst FROM gaps)
SELECT worker, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_replays,
    count(DISTINCT id) AS n_tasks
FROM bursts GROUP BY worker, burst"""
