"""Batch jobs for the task workflow: submission, worker replies, roll-up and recovery."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructType

from millrace.functions.codecs import json_bytes, json_text
from millrace.functions.ids import stable_uuid
from millrace.functions.text import utf8
from millrace.functions.times import DAY, shift_time
from millrace.operators.keyed import last_per_key
from millrace.operators.payloads import MALFORMED, decode_json, parse_valid_json
from millrace.operators.rollup import RollUp, collect_replies
from millrace.operators.tasks import (
    ASSIGNMENT_SCHEMA,
    build_initial_statuses,
    quorum_state,
    read_replies,
    read_statuses,
    build_worker_replies,
)
from millrace.protocol import (
    DEFAULT_ACTION,
    INITIAL,
    OK,
    PENDING,
    QUORUM,
    STATUS_TOPIC,
    WORKERS,
)
from millrace.schemas import (
    ENVELOPE_SCHEMA,
    LOG_ORDER,
    SENT_ORDER,
    STATUS_SCHEMA,
    TASK_SCHEMA,
    string_struct,
)
from millrace.sources.rejects import RejectSink
from millrace.sources.scratch import cached, materialize
from millrace.sources.tables import VersionedTable, TableSpec
from millrace.sources.topics import FolderLog, TopicLog, build_records

ORDER_ORIGIN = "order_id bigint, id_is_new boolean"
RETRY_ORIGIN = "worker string"
EXPIRED_ORIGIN = "n_records bigint, last_status_at timestamp"
RETRY_TOPIC_PREFIX = f"{STATUS_TOPIC}_retry-"

CURRENT_STATUSES = TableSpec(
    StructType(
        [
            *string_struct("key_text"),
            *STATUS_SCHEMA,
            ENVELOPE_SCHEMA["partition_no"],
            ENVELOPE_SCHEMA["offset_no"],
        ]
    ),
    keys=("key_text",),
)
RESTORED_ROLLUPS = TableSpec(
    "id string, n_restored bigint, n_added bigint, state string, "
    f"tasks array<{TASK_SCHEMA.simpleString()}>, last_added_at timestamp, partition_no int",
    keys=("id",),
)
ANSWER_MAP_SCHEMA = "map<string, array<string>>"


def submit_tasks(
    orders: DataFrame, log: TopicLog, token: str, topic: str = STATUS_TOPIC
) -> None:
    """Publish an INITIAL status per order.

    An order without a task id gets a deterministic UUID derived from the token and the order id,
    so reruns produce the same ids.
    """
    log.append(
        _build_initial_statuses(
            orders, stable_uuid(f"tasks/{token}", col("order_id")), topic
        ),
        token,
    )


def scatter_gather(
    orders: DataFrame,
    status_log: FolderLog,
    reply_log: FolderLog,
    token: str,
    workers: Sequence[str] = WORKERS,
    quorum: int = QUORUM,
) -> None:
    """Submit orders, generate every worker's reply to each, and publish a status after each reply.

    A missing task id defaults to the order id. Each step reads the previous step's stored output,
    and an interrupted run resumes when restarted with the same token.
    """
    submissions = _build_initial_statuses(
        orders, col("order_id").cast("string"), STATUS_TOPIC
    )
    submitted = status_log.append(submissions, f"{token}/submit")
    new_replies = reply_log.append(
        _build_worker_replies(submitted, workers), f"{token}/answer"
    )
    # Replies from earlier runs count towards the roll-up, but their statuses are already published.
    min_offset, max_offset = new_replies.agg(
        F.min("offset_no"), F.max("offset_no")
    ).first()
    all_replies = _read_full_replies(
        reply_log.read().filter(col("offset_no") <= lit(max_offset))
    )
    flagged_replies = all_replies.withColumn(
        "arrival", col("offset_no") >= lit(min_offset)
    )
    grouped_replies = collect_replies(flagged_replies, current=lit(True))
    RollUp.every_reply(quorum=quorum).publish(
        grouped_replies, status_log, f"{token}/roll-up"
    )


def replay_task_loop(
    old_statuses: DataFrame,
    old_replies: DataFrame,
    status_log: FolderLog,
    reply_log: FolderLog,
    workers: Sequence[str] = WORKERS,
    quorum: int = QUORUM,
) -> DataFrame:
    """Replay existing topics through the workers and roll-up, each consuming the other's output.

    New records are appended to the two logs. The loop ends when an iteration writes no records.
    Returns each task's old and new reply counts and the resulting state.
    """

    def materialize_replies(
        records: DataFrame, is_old: bool, arrival: int
    ) -> DataFrame:
        tag_columns = {"is_old": lit(is_old), "arrival": lit(arrival)}
        return materialize(_read_full_replies(records)).withColumns(tag_columns)

    def run_workers(status_records: DataFrame, arrival: int) -> DataFrame:
        return materialize_replies(
            reply_log.append(_build_worker_replies(status_records, workers)),
            False,
            arrival,
        )

    iteration = 0
    all_replies = pending_replies = materialize_replies(
        old_replies, True, iteration
    ).union(run_workers(old_statuses, iteration))
    while not pending_replies.isEmpty():
        rollups = RollUp(quorum=quorum).publish(
            collect_replies(all_replies, lit(iteration)), status_log
        )
        iteration += 1
        pending_replies = run_workers(rollups, iteration)
        all_replies = all_replies.union(pending_replies)

    return (
        all_replies.groupBy("id")
        .agg(
            count_if("is_old").alias("n_old"),
            count_if(~col("is_old")).alias("n_new"),
            count("*").alias("n_tasks"),
        )
        .withColumn("state", quorum_state(col("n_tasks"), quorum))
    )


def restore_rollups(
    statuses: DataFrame,
    replies: DataFrame,
    table: VersionedTable,
    log: TopicLog,
    rollup: RollUp = RollUp(),
) -> None:
    """Restore roll-ups from their last published statuses after losing state and older replies.

    Each task's latest roll-up is extended with the replies sent after it. All tasks are written to
    the table. Tasks with new replies also get a new status, in the partition of the previous one.
    """
    rollups = read_statuses(statuses, "tasks").filter(col("state").isin(PENDING, OK))
    restored = last_per_key(rollups, ["id"], LOG_ORDER).select(
        "id", coalesce("tasks", array()).alias("restored"), "ts", "partition_no"
    )
    entry = struct(*SENT_ORDER, struct(*TASK_SCHEMA.names).alias("task"))
    grouped_replies = (
        _read_full_replies(replies)
        .groupBy("id")
        .agg(collect_list(entry).alias("entries"))
    )
    new_replies = F.filter(
        "entries", lambda reply: isnull("ts") | (reply.ts > col("ts"))
    )
    joined = restored.join(grouped_replies, "id", "full")
    joined = joined.withColumn("added", coalesce(sort_array(new_replies), array()))
    tasks = concat(coalesce("restored", array()), "added.task")
    rollup_columns = {
        "n_restored": array_size("restored").cast("long"),
        "n_added": array_size("added").cast("long"),
        "state": quorum_state(array_size(tasks), rollup.quorum),
        "tasks": tasks,
        "last_added_at": array_max("added.ts"),
    }
    changed = table.replace(joined.withColumns(rollup_columns)).filter(
        col("n_added") > 0
    )
    json_fragments = transform("tasks", json_text)
    sent_at = col("last_added_at")
    log.append(
        rollup.records(changed, json_fragments, sent_at, partition=col("partition_no"))
    )


def publish_answer_maps(replies: DataFrame, log: TopicLog, topic: str) -> None:
    """Publish a JSON map of each worker to its ordered reply states, keyed by task id."""
    worker_replies = read_replies(replies, "state", "worker").filter(
        isnotnull("worker")
    )
    states = sort_array(collect_list(struct(*SENT_ORDER, "state")))["state"]
    worker_states = worker_replies.groupBy("id", "worker").agg(states.alias("states"))
    answers = map_from_entries(sort_array(collect_list(struct("worker", "states"))))
    answer_maps = worker_states.groupBy("id").agg(json_bytes(answers).alias("answers"))
    log.append(
        build_records(
            answer_maps, topic=lit(topic), key=col("id"), value=col("answers")
        )
    )


def read_answer_maps(
    records: DataFrame, schema: DataType | str = ANSWER_MAP_SCHEMA
) -> DataFrame:
    """Explode a topic of answer maps into one row per entry in each worker's list of states."""
    worker_states = parse_valid_json(records, schema).select(
        utf8("msg_key").alias("id"),
        size("payload").alias("n_workers"),
        explode("payload").alias("worker", "states"),
    )
    entries = worker_states.select("*", posexplode("states").alias("place", "state"))
    entry_no = (col("place") + 1).cast("long").alias("entry_no")
    return entries.select("id", "worker", entry_no, "state", "n_workers")


def compact_statuses(
    records: DataFrame, table: VersionedTable, rejects: RejectSink
) -> None:
    """Overwrite the table with the latest status per record key, excluding deleted keys.

    Malformed records pass through the aggregation as single-row groups, so the topic is parsed
    only once.
    """
    is_malformed = col("verdict") == MALFORMED
    rejected = when(is_malformed, struct(*ENVELOPE_SCHEMA.names, "verdict")).alias(
        "rejected"
    )
    decoded = decode_json(records, STATUS_SCHEMA).filter(
        is_malformed | isnotnull("msg_key")
    )
    changes = decoded.select(
        utf8("msg_key").alias("key_text"), rejected, "payload", *LOG_ORDER
    )
    with cached(last_per_key(changes, ["key_text", "rejected"], LOG_ORDER)) as latest:
        rejects.screen(latest.select("rejected.*"), MALFORMED)
        statuses = latest.filter(isnotnull("payload")).select(
            "key_text", "payload.*", *LOG_ORDER
        )
        table.replace(statuses.withColumn("tasks", coalesce("tasks", array())))


def expire_statuses(
    records: DataFrame, log: TopicLog, retention: timedelta = 7 * DAY
) -> None:
    """Publish tombstones for keys in state OK with no new status for at least ``retention``.

    Tasks are never closed automatically, so tables built from the topic would grow without bound.
    Age is measured against the topic's latest timestamp. Compaction is per partition, so every
    partition containing the key gets a tombstone. ``log`` must continue the offsets of ``records``.
    """
    is_valid = col("verdict") != MALFORMED
    keyed = decode_json(records.filter(isnotnull("msg_key")), string_struct("state"))
    key_stats = keyed.groupBy("topic", "msg_key").agg(
        F.max(when(is_valid, struct(*LOG_ORDER, "payload.state")))["state"].alias(
            "state"
        ),
        count_if(is_valid).alias("n_records"),
        F.max(when(is_valid, col("ts"))).alias("last_status_at"),
        collect_set("partition_no").alias("partitions"),
    )
    is_idle = (
        shift_time("last_status_at", retention) <= records.agg(F.max("ts")).scalar()
    )
    expired = key_stats.filter((col("state") == OK) & is_idle)
    log.append(
        build_records(
            expired.withColumn("holder", explode("partitions")),
            topic=col("topic"),
            key=col("msg_key"),
            value=lit(None),
            # A tombstone with the current timestamp would make every key in an archive look idle.
            ts=shift_time("last_status_at", retention),
            partition=col("holder"),
            origin=["n_records", "last_status_at"],
        )
    )


def redispatch(
    statuses: DataFrame,
    replies: DataFrame,
    log: TopicLog,
    workers: Sequence[str] = WORKERS,
) -> None:
    """Resubmit each unfinished task to the retry topic of every worker that hasn't replied.

    A retry keeps the action and timestamp of the task's first submission.
    """
    state = col("state")
    submission = when(state == INITIAL, struct(*SENT_ORDER, "action"))
    tasks = (
        read_statuses(statuses, "action")
        .filter(state.isin(INITIAL, OK))
        .groupBy("id")
        .agg(F.min(submission).alias("first"), bool_or(state == OK).alias("finished"))
    )
    worker_replies = read_replies(replies, "worker").filter(
        col("worker").isin(list(workers))
    )
    responders = worker_replies.groupBy("id").agg(
        collect_set("worker").alias("answered_by")
    )
    all_workers = lit(list(workers)).cast("array<string>")
    pending_workers = array_except(all_workers, coalesce("answered_by", array()))
    retries = (
        tasks.filter(~col("finished"))
        .join(responders, "id", "left")
        .withColumn("worker", explode(pending_workers))
        .select("id", "worker", "first.action", col("first.ts").alias("submitted_at"))
    )
    retry_topic = concat(lit(RETRY_TOPIC_PREFIX), "worker")
    log.append(build_initial_statuses(retries, retry_topic, origin=["worker"]))


def _build_initial_statuses(
    orders: DataFrame, fallback_id: Column, topic: str
) -> DataFrame:
    tasks = orders.dropDuplicates(["order_id"]).select(
        "order_id",
        coalesce("task_id", fallback_id).alias("id"),
        isnull("task_id").alias("id_is_new"),
        coalesce("task_action", lit(DEFAULT_ACTION)).alias("action"),
        col("ordered_at").alias("submitted_at"),
    )
    return build_initial_statuses(tasks, lit(topic), origin=["order_id", "id_is_new"])


def _build_worker_replies(
    status_records: DataFrame, workers: Sequence[str]
) -> DataFrame:
    decoded = decode_json(status_records, ASSIGNMENT_SCHEMA)
    return build_worker_replies(decoded.filter(isnotnull("payload.id")), workers)


def _read_full_replies(records: DataFrame) -> DataFrame:
    return read_replies(records, "action", "state", "worker")
