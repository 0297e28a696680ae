"""Reports that track tasks across the status and reply topics.

Each topic is aggregated to one row per task before joining, so reused IDs cause no join fan-out.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from millrace.functions.arrays import array_length
from millrace.functions.times import HOUR, floor_time, millis_between
from millrace.operators.keyed import last_per_key, top_per_key
from millrace.operators.payloads import parse_valid_json
from millrace.operators.running import with_previous
from millrace.operators.tasks import (
    quorum_state,
    read_replies,
    read_statuses,
    aggregate_submissions,
)
from millrace.protocol import INITIAL, OK, PENDING, QUORUM
from millrace.schemas import LOG_ORDER, STATUS_SCHEMA, TASK_SCHEMA
from millrace.sources.scratch import materialize


def flatten_statuses(statuses: DataFrame) -> DataFrame:
    """Explode statuses to one row per reply; one with no replies gets a row with ``entry_no`` 0."""
    entries = parse_valid_json(statuses, STATUS_SCHEMA).select(
        "partition_no",
        "offset_no",
        "payload.id",
        "payload.state",
        posexplode_outer("payload.tasks").alias("at", "entry"),
    )
    return entries.select(
        "partition_no",
        "offset_no",
        "id",
        "state",
        coalesce(col("at") + 1, lit(0)).alias("entry_no"),
        *(col("entry")[name].alias(f"entry_{name}") for name in TASK_SCHEMA.names),
    )


def compute_lifecycles(
    statuses: DataFrame, replies: DataFrame, quorum: int = QUORUM
) -> DataFrame:
    """Return the submission, first-reply and quorum timestamps for each task."""
    reply_times = materialize(read_replies(replies).select("id", "ts"))
    reply_stats = reply_times.groupBy("id").agg(
        count("*").alias("n_replies"), F.min("ts").alias("first_reply_at")
    )
    tasks = (
        aggregate_submissions(statuses)
        .join(reply_stats, "id", "left")
        .join(_get_quorum_times(reply_times, quorum), "id", "left")
        .fillna({"n_replies": 0})
    )
    n_replies = col("n_replies")
    return tasks.withColumns(
        {
            "quorum_ms": millis_between("submitted_at", "quorum_at"),
            "state": when(n_replies == 0, INITIAL).otherwise(
                quorum_state(n_replies, quorum)
            ),
        }
    )


def compute_hourly_backlog(
    statuses: DataFrame, replies: DataFrame, quorum: int = QUORUM
) -> DataFrame:
    """Count submitted, finished and open tasks per UTC hour.

    A task finishes on an OK status or on reaching quorum, whichever comes first, since either
    topic may have lost records to retention. The unpartitioned window sees only one row per hour.
    """
    state, ts = col("state"), col("ts")
    tasks = (
        read_statuses(statuses)
        .groupBy("id")
        .agg(
            F.min(when(state == INITIAL, ts)).alias("submitted_at"),
            F.min(when(state == OK, ts)).alias("ok_at"),
        )
        .filter(isnotnull("submitted_at"))
    )
    earliest_finish = least("ok_at", "quorum_at")
    finished_at = when(
        earliest_finish.isNotNull(), greatest(earliest_finish, "submitted_at")
    )
    events = tasks.join(
        _get_quorum_times(read_replies(replies), quorum), "id", "left"
    ).select(posexplode(array("submitted_at", finished_at)).alias("is_finish", "at"))
    hourly_counts = (
        events.filter(isnotnull("at"))
        .groupBy(floor_time("at", HOUR).alias("hour_start"))
        .agg(
            count_if(col("is_finish") == 0).alias("n_submitted"),
            count_if(col("is_finish") == 1).alias("n_finished"),
        )
    )
    net_change = col("n_submitted") - col("n_finished")
    return hourly_counts.withColumn(
        "n_open", F.sum(net_change).over(Window.orderBy("hour_start"))
    )


def audit_quorum(replies: DataFrame, quorum: int = QUORUM) -> DataFrame:
    """Compare each task's state by reply count with a strict state by distinct OK workers."""
    by_worker = (
        read_replies(replies, "state", "worker")
        .groupBy("id", "worker")
        .agg(count("*").alias("sent"), count_if(col("state") == OK).alias("sent_ok"))
    )
    tasks = by_worker.groupBy("id").agg(
        F.sum("sent").alias("n_replies"),
        F.sum("sent_ok").alias("n_ok"),
        count("worker").alias("n_workers"),
        count_if(isnotnull("worker") & (col("sent_ok") > 0)).alias("n_ok_workers"),
    )
    return tasks.withColumns(
        {
            "state": quorum_state(col("n_replies"), quorum),
            "strict_state": quorum_state(col("n_ok_workers"), quorum),
        }
    )


def reconcile_statuses(
    statuses: DataFrame, replies: DataFrame, quorum: int = QUORUM
) -> DataFrame:
    """Compare each task's latest published rollup with one recomputed from retained replies."""
    rollups = read_statuses(statuses, "tasks").filter(col("state").isin(PENDING, OK))
    rollups = rollups.select(
        "id",
        col("state").alias("published_state"),
        array_length("tasks").cast("long").alias("published_n"),
        *LOG_ORDER,
    )
    published = last_per_key(rollups, ["id"], LOG_ORDER).drop(*LOG_ORDER)
    by_task = read_replies(replies).groupBy("id")
    recomputed = by_task.agg(
        quorum_state(count("*"), quorum).alias("recomputed_state"),
        count("*").alias("recomputed_n"),
    )
    is_match = (col("published_state") == col("recomputed_state")) & (
        col("published_n") == col("recomputed_n")
    )
    verdict = (
        when(isnull("published_n"), "unpublished")
        .when(isnull("recomputed_n"), "no_replies")
        .when(is_match, "same")
        .otherwise("differs")
    )
    return published.join(recomputed, "id", "full").withColumn("verdict", verdict)


def find_orphan_replies(replies: DataFrame, statuses: DataFrame) -> DataFrame:
    """Find task IDs with replies but no submission, which roll up into spurious statuses."""
    by_task = read_replies(replies, "worker").groupBy("id")
    reply_stats = by_task.agg(
        count("*").alias("n_replies"),
        count_distinct("worker").alias("n_workers"),
        F.min("ts").alias("first_at"),
        F.max("ts").alias("last_at"),
    )
    is_submitted = bool_or(col("state").eqNullSafe(INITIAL)).alias("submitted")
    known_tasks = read_statuses(statuses).groupBy("id").agg(is_submitted)
    orphans = reply_stats.join(known_tasks, "id", "left").filter(
        ~col("submitted").eqNullSafe(True)
    )
    return orphans.withColumn("has_status", isnotnull("submitted")).drop("submitted")


def count_state_transitions(statuses: DataFrame) -> DataFrame:
    """Count occurrences and distinct tasks for each state transition on the status topic."""
    task_states = read_statuses(statuses).filter(isnotnull("state")).drop("ts")
    transitions = with_previous(
        materialize(task_states), ["id"], LOG_ORDER, "state", "from_state"
    )
    return (
        transitions.filter(isnotnull("from_state"))
        .groupBy("from_state", col("state").alias("to_state"))
        .agg(count("*").alias("n_transitions"), count_distinct("id").alias("n_tasks"))
    )


def _get_quorum_times(replies: DataFrame, quorum: int) -> DataFrame:
    earliest = top_per_key(replies, ["id"], ["ts"], quorum)
    return earliest.filter(col("place") == quorum).select(
        "id", col("ts").alias("quorum_at")
    )
