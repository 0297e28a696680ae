"""Pipelines over the task topics ``task_inputs``, ``task_statuses`` and ``task_replies``."""

import uuid
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, struct, when
from pyspark.sql.types import ArrayType

from millrace.functions.arrays import array_length
from millrace.functions.headers import correlation_id
from millrace.functions.text import utf8
from millrace.functions.times import SECOND, floor_time
from millrace.jobs import tasks as jobs
from millrace.jobs import typed
from millrace.operators.handlers import REPLY_ORIGIN, python_handler
from millrace.operators.payloads import NULL_PAYLOAD, decode_json
from millrace.operators.rollup import (
    RollUp,
    latest_rollups,
    published_statuses,
    format_replies,
    status_history,
)
from millrace.operators.tasks import read_replies
from millrace.protocol import OK, STATUS_TOPIC, TASK_OUTPUT_TOPIC, TASK_REPLY_TOPIC
from millrace.reports import tasks as reports
from millrace.reports import workers
from millrace.reports.topics import profile_fields
from millrace.schemas import (
    SENT_ORDER,
    STATUS_SCHEMA,
    TASK_SCHEMA,
    Schema,
    string_struct,
)
from millrace.sources.dataset import Dataset
from millrace.streaming import tasks as streams
from millrace.streaming.consumers import TAP_METRICS_SCHEMA, serve_typed
from millrace.streaming.tables import STATE_BOARD, maintain_state_board
from millrace.streaming.timeouts import ALERT_TOPIC, TimeoutMonitor, get_active_alerts
from millrace.workspace import Workspace

REPLY_TALLY = "id string, n_total int, n_ok int"


def tally_replies(status: Column) -> Column:
    """Typed handler that counts a status's total and OK replies, or returns null if it has none."""
    n_total = array_length(status["tasks"])
    n_ok = array_size(F.filter(status["tasks"], lambda task: task.state == OK))
    counts = struct(
        status["id"].alias("id"), n_total.alias("n_total"), n_ok.alias("n_ok")
    )
    return when(n_total > 0, counts)


def task_state_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the input tasks to another topic with their state set to Changed."""
    workspace = Workspace.temporary(spark)
    log = workspace.log(TASK_OUTPUT_TOPIC)
    streams.rewrite_states(
        Dataset(spark, data_dir).stream("task_inputs"),
        log,
        workspace.folder("figures", TAP_METRICS_SCHEMA),
        workspace.rejects("tasks"),
        workspace.reader("rewriter"),
    ).awaitTermination()
    return decode_json(log.read(), TASK_SCHEMA).select(
        "partition_no", "offset_no", utf8("msg_key").alias("key_text"), "payload.*"
    )


def task_id_state_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the input tasks and list the id and state of every record."""
    return _list_states(Dataset(spark, data_dir).stream("task_inputs"), TASK_SCHEMA)


def status_history_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the status topic and list the id and state of every published status."""
    return _list_states(Dataset(spark, data_dir).stream("task_statuses"), STATUS_SCHEMA)


def task_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input tasks into a typed table, classifying records as valid, null or malformed."""
    workspace = Workspace.temporary(spark)
    records = Dataset(spark, data_dir).records("task_inputs")
    table = workspace.table("tasks", typed.typed_table_spec(TASK_SCHEMA))
    classified = typed.load_json(
        records, TASK_SCHEMA, table, workspace.rejects("tasks")
    )
    flattened = classified.select("partition_no", "offset_no", "verdict", "payload.*")
    return flattened.replace(NULL_PAYLOAD, "null_task", ["verdict"])


def task_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types producers send, flagging fields not in the task schema."""
    return profile_fields(Dataset(spark, data_dir).records("task_inputs"), TASK_SCHEMA)


def task_submit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an INITIAL status for every task order."""
    log = Workspace.temporary(spark).log(STATUS_TOPIC)
    jobs.submit_tasks(
        Dataset(spark, data_dir).table("task_orders"), log, uuid.uuid4().hex
    )
    return decode_json(log.read(jobs.ORDER_ORIGIN), STATUS_SCHEMA).select(
        "origin.order_id",
        "payload.id",
        utf8("msg_key").alias("key_text"),
        "origin.id_is_new",
        "payload.action",
        "payload.state",
        array_size("payload.tasks").alias("n_tasks"),
    )


def task_worker_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a reply from both workers for every INITIAL status in the stream."""
    workspace = Workspace.temporary(spark)
    log = workspace.log(TASK_REPLY_TOPIC)
    rejects = workspace.rejects("statuses")
    statuses = Dataset(spark, data_dir).stream("task_statuses")
    streams.serve_tasks(
        statuses, log, rejects, workspace.reader("workers")
    ).awaitTermination()
    return decode_json(log.read(REPLY_ORIGIN), TASK_SCHEMA).select(
        "origin.partition_no",
        "origin.offset_no",
        "payload.worker",
        "payload.id",
        "payload.action",
        "payload.state",
        col("topic").alias("reply_topic"),
        correlation_id().alias("correlation_id"),
    )


def typed_handler_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`tally_replies` over the status topic and publish its results."""
    log = Workspace.temporary(spark).log(TASK_REPLY_TOPIC)
    statuses = Dataset(spark, data_dir).records("task_statuses")
    typed.apply_typed_handler(statuses, tally_replies, STATUS_SCHEMA, REPLY_TALLY, log)
    return decode_json(log.read(REPLY_ORIGIN), REPLY_TALLY).select(
        "origin.partition_no",
        "origin.offset_no",
        col("topic").alias("reply_topic"),
        "payload.*",
        correlation_id().alias("correlation_id"),
    )


def process_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the input tasks with a plain Python handler that reports missing fields."""

    def find_missing_fields(task: dict) -> dict | None:
        missing = [name for name in ("id", "action", "state") if task[name] is None]
        return {"id": task["id"], "missing": ",".join(missing)} if missing else None

    workspace = Workspace.temporary(spark)
    reply_schema = string_struct("id", "missing")
    log = workspace.log("gaps")
    handler = python_handler(find_missing_fields, reply_schema)
    tasks = Dataset(spark, data_dir).stream("task_inputs")
    rejects = workspace.rejects("tasks")
    serve_typed(
        tasks,
        handler,
        TASK_SCHEMA,
        reply_schema,
        log,
        rejects,
        workspace.reader("checker"),
    ).awaitTermination()
    return decode_json(log.read(REPLY_ORIGIN), reply_schema).select(
        "origin.partition_no",
        "origin.offset_no",
        col("topic").alias("reply_topic"),
        "payload.*",
    )


def status_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the reply stream into statuses and return the latest status for each task."""
    return latest_rollups(
        _run_rollup(Dataset(spark, data_dir).stream("task_replies"), RollUp())
    )


def status_updates_merged_by_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one status update per task and one-second event-time window."""
    updates = _run_rollup(
        Dataset(spark, data_dir).stream("task_replies"), RollUp.every(SECOND)
    )
    return published_statuses(updates).select(
        "id",
        floor_time("ts", SECOND).alias("interval_start"),
        "state",
        "n_tasks",
        col("ts").alias("last_reply_at"),
    )


def status_rollup_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the rollup from its latest published statuses and any subsequent replies."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.temporary(spark)
    statuses = data.records("task_statuses")
    table = workspace.table("roll-ups", jobs.RESTORED_ROLLUPS)
    log = workspace.log(STATUS_TOPIC, follows=statuses)
    jobs.restore_rollups(statuses, data.records("task_replies"), table, log)
    return table.read().select("id", "n_restored", "n_added", "state", format_replies())


def task_list_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the input stream's task arrays and single tasks into one record per task."""
    workspace = Workspace.temporary(spark)
    topic = "single-tasks"
    log = workspace.log(topic)
    rejects = workspace.rejects("lists")
    reader = workspace.reader("unpacker")
    inputs = Dataset(spark, data_dir).stream("task_inputs")
    streams.unpack_lists(
        inputs, ArrayType(TASK_SCHEMA), log, rejects, reader, topic
    ).awaitTermination()
    return decode_json(log.read(streams.UNPACKED_ORIGIN_SCHEMA), TASK_SCHEMA).select(
        "origin.*", "payload.*"
    )


def worker_answer_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each task's replies as a JSON map keyed by worker, and read them back as rows."""
    topic = "task-answers"
    log = Workspace.temporary(spark).log(topic)
    jobs.publish_answer_maps(
        Dataset(spark, data_dir).records("task_replies"), log, topic
    )
    return jobs.read_answer_maps(log.read())


def status_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each task's aggregated state as of every reply."""
    replies = read_replies(
        Dataset(spark, data_dir).records("task_replies"), "state", "worker"
    )
    return status_history(replies).select(
        "id",
        "n_tasks",
        col("task_state").alias("state"),
        "worker",
        col("state").alias("reply_state"),
        *SENT_ORDER,
    )


def scatter_gather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the task orders end to end and return the status topic's history."""
    workspace = Workspace.temporary(spark)
    status_log = workspace.log(STATUS_TOPIC)
    reply_log = workspace.log(TASK_REPLY_TOPIC)
    orders = Dataset(spark, data_dir).table("task_orders")
    jobs.scatter_gather(orders, status_log, reply_log, token="orders")
    return published_statuses(status_log.read()).select(
        "id", "state", "action", "n_tasks"
    )


def task_loop_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the existing topics through the workers and rollup until no new records appear."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.temporary(spark)
    statuses = data.records("task_statuses")
    replies = data.records("task_replies")
    return jobs.replay_task_loop(
        statuses,
        replies,
        workspace.log(STATUS_TOPIC, follows=statuses),
        workspace.log(TASK_REPLY_TOPIC, follows=replies),
    )


def task_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the status topic into a table of each task's latest status, applying tombstones."""
    workspace = Workspace.temporary(spark)
    table = workspace.table("statuses", jobs.CURRENT_STATUSES)
    records = Dataset(spark, data_dir).records("task_statuses")
    jobs.compact_statuses(records, table, workspace.rejects("statuses"))
    n_tasks = array_length("tasks").alias("n_tasks")
    return table.read().select(
        "key_text", "id", "action", "state", n_tasks, "offset_no"
    )


def status_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a tombstone for every finished task with no status update for a week."""
    statuses = Dataset(spark, data_dir).records("task_statuses")
    log = Workspace.temporary(spark).log(STATUS_TOPIC, follows=statuses)
    jobs.expire_statuses(statuses, log)
    expired_keys = (
        log.read(jobs.EXPIRED_ORIGIN).select("topic", "msg_key", "origin").distinct()
    )
    return expired_keys.select(utf8("msg_key").alias("key_text"), "origin.*")


def task_redispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue each unfinished task for every worker that has not replied to it."""
    data = Dataset(spark, data_dir)
    log = Workspace.temporary(spark).log("retries")
    jobs.redispatch(data.records("task_statuses"), data.records("task_replies"), log)
    return decode_json(log.read(jobs.RETRY_ORIGIN), STATUS_SCHEMA).select(
        "payload.id", "origin.worker", "payload.action", col("ts").alias("submitted_at")
    )


def reply_once_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the reply stream by task and worker."""
    workspace = Workspace.temporary(spark)
    log = workspace.log("replies-once")
    replies = Dataset(spark, data_dir).stream("task_replies")
    streams.deduplicate_replies(
        replies, log, workspace.reader("filter")
    ).awaitTermination()
    deduplicated = read_replies(log.read(), "action", "state", "worker")
    return deduplicated.select(
        "id", "worker", "action", "state", "partition_no", "offset_no"
    )


def task_state_board_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a streaming count of tasks by current state."""
    workspace = Workspace.temporary(spark)
    counts_table = workspace.table("state-board", STATE_BOARD)
    statuses = Dataset(spark, data_dir).stream("task_statuses")
    maintain_state_board(
        statuses, counts_table, workspace.reader("board")
    ).awaitTermination()
    return counts_table.read()


def task_timeout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for each task that doesn't reach quorum within a minute."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.temporary(spark)
    alert_log = workspace.log(ALERT_TOPIC)
    statuses = data.stream("task_statuses")
    replies = data.stream("task_replies")
    monitor = TimeoutMonitor(patience=timedelta(0))
    monitor.start(
        statuses, replies, alert_log, workspace.reader("monitor")
    ).awaitTermination()
    return get_active_alerts(alert_log.read())


def status_json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode nested statuses and flatten them into one row per reply."""
    return reports.flatten_statuses(Dataset(spark, data_dir).records("task_statuses"))


def task_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each submitted task received its first reply and reached quorum."""
    data = Dataset(spark, data_dir)
    return reports.compute_lifecycles(
        data.records("task_statuses"), data.records("task_replies")
    )


def task_backlog_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly backlog of unfinished tasks."""
    data = Dataset(spark, data_dir)
    return reports.compute_hourly_backlog(
        data.records("task_statuses"), data.records("task_replies")
    )


def quorum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reply-count quorum with one that requires OK replies from distinct workers."""
    return reports.audit_quorum(Dataset(spark, data_dir).records("task_replies"))


def status_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the published statuses with those recomputed from the retained replies."""
    data = Dataset(spark, data_dir)
    return reports.reconcile_statuses(
        data.records("task_statuses"), data.records("task_replies")
    )


def task_orphan_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find replies to tasks that were never submitted."""
    data = Dataset(spark, data_dir)
    return reports.find_orphan_replies(
        data.records("task_replies"), data.records("task_statuses")
    )


def task_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count task state transitions to reveal skipped, repeated and backward steps."""
    return reports.count_state_transitions(
        Dataset(spark, data_dir).records("task_statuses")
    )


def worker_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each worker's daily volume, failures and reply latency."""
    data = Dataset(spark, data_dir)
    return workers.build_scorecard(
        data.records("task_replies"), data.records("task_statuses")
    )


def worker_replay_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect worker restarts from bursts of duplicate replies."""
    return workers.detect_replay_bursts(
        Dataset(spark, data_dir).records("task_replies")
    )


def _list_states(records: DataFrame, schema: Schema) -> DataFrame:
    workspace = Workspace.temporary(records.sparkSession)
    output = workspace.folder("states", streams.LISTED_STATES_SCHEMA)
    rejects = workspace.rejects("records")
    streams.list_states(
        records, schema, output, rejects, workspace.reader("lister")
    ).awaitTermination()
    return output.read()


def _run_rollup(replies: DataFrame, rollup: RollUp) -> DataFrame:
    workspace = Workspace.temporary(replies.sparkSession)
    log = workspace.log(STATUS_TOPIC)
    rejects = workspace.rejects("replies")
    streams.roll_up(
        replies, rollup, log, rejects, workspace.reader("roll-up")
    ).awaitTermination()
    return log.read()
