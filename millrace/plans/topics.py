"""Payload-agnostic pipelines that write, read, copy and inspect topics."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, json_object_keys, lit, octet_length

from millrace.functions.arrays import array_length
from millrace.functions.text import utf8
from millrace.jobs import messages, migration, takeover, typed
from millrace.jobs import topics as jobs
from millrace.operators.running import Running, with_running_aggregates
from millrace.protocol import MESSAGE_TOPIC
from millrace.reports import readers
from millrace.reports import topics as reports
from millrace.schemas import COMMITS_SCHEMA, POSITION_COLUMNS
from millrace.sources.dataset import Dataset
from millrace.streaming import consumers
from millrace.workspace import Workspace

SUBSCRIPTION = ("svc-quote", "svc-ledger", "svc-absent")
RESET_TIME = datetime(2025, 3, 12, tzinfo=UTC)
PROFILED_TABLES = (
    "text_lines",
    "count_updates",
    "task_inputs",
    "task_statuses",
    "task_replies",
    "rpc_requests",
)


def message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox to a single topic as unkeyed records."""
    log = Workspace.temporary(spark).log(MESSAGE_TOPIC)
    messages.publish_messages(Dataset(spark, data_dir).table("outbox_messages"), log)
    return log.read().select(
        "topic", *_key_value_as_text(), octet_length("msg_value").alias("n_bytes")
    )


def message_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the text topic from the earliest offset with a fixed consumer id."""
    workspace = Workspace.temporary(spark)
    output = workspace.folder("messages", consumers.TEXT_RECORDS_SCHEMA)
    lines = Dataset(spark, data_dir).stream("text_lines")
    consumers.consume_text(
        lines, output, workspace.reader("consumer")
    ).awaitTermination()
    return output.read()


def topic_subscribe(
    spark: SparkSession, data_dir: str, topics: Sequence[str] = SUBSCRIPTION
) -> DataFrame:
    """Read the given request topics, decoding keys and values as text."""
    records = Dataset(spark, data_dir).log("rpc_requests").subscribe(topics)
    return records.select(
        *POSITION_COLUMNS,
        "ts",
        *_key_value_as_text(),
        array_length("headers").alias("n_headers")
    )


def topic_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read requests from each worker group's committed offsets, then commit the new offsets."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.temporary(spark)
    return takeover.resume(
        data.records("rpc_requests"),
        data.table("reader_commits"),
        workspace.folder("resumed", takeover.RESUMED_SCHEMA),
        workspace.folder("commits", COMMITS_SCHEMA),
    )


def reader_offset_reset(
    spark: SparkSession, data_dir: str, since: datetime = RESET_TIME
) -> DataFrame:
    """Reset each worker group's offsets to ``since`` and count redelivered and skipped requests."""
    data = Dataset(spark, data_dir)
    requests = data.records("rpc_requests")
    commits = data.table("reader_commits")
    commit_log = Workspace.temporary(spark).folder("commits", COMMITS_SCHEMA)
    return takeover.reset_offsets(requests, commits, since, commit_log)


def topic_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate request topics to a new store and list old and new offsets per record and commit."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.temporary(spark)
    target_log = workspace.log("requests")
    commit_log = workspace.folder("commits", migration.MIGRATED_COMMITS)
    requests = data.records("rpc_requests")
    commits = data.table("reader_commits")
    migration.migrate_topics(requests, commits, target_log, commit_log)
    record_offsets = target_log.read(migration.MIGRATED_ORIGIN).select(
        lit("record"),
        lit(None),
        "topic",
        "partition_no",
        "origin.old_offset",
        "offset_no",
    )
    committed_offsets = commit_log.read().select(
        lit("commit"),
        "group_name",
        "topic",
        "partition_no",
        "old_offset",
        "next_offset",
    )
    columns = (
        "kind",
        "group_name",
        "topic",
        "partition_no",
        "old_offset",
        "new_offset",
    )
    return record_offsets.union(committed_offsets).toDF(*columns)


def topic_write_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the outbox after the request topics' existing records, preserving per-key order."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.temporary(spark)
    log = workspace.log("requests", follows=data.records("rpc_requests"))
    messages.route_messages(data.table("outbox_messages"), log, workspace.unsendable())
    return log.read(messages.MESSAGE_ORIGIN).select(
        "origin.message_id",
        "topic",
        *_key_value_as_text(),
        "ts",
        "partition_no",
        "offset_no"
    )


def rekey_by_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-key the worker replies by task id and return their old and new partitions and offsets."""
    topic = "replies-by-task"
    log = Workspace.temporary(spark).log(topic)
    jobs.rekey(Dataset(spark, data_dir).records("task_replies"), log, topic)
    rekeyed = log.read(jobs.REKEYED_ORIGIN).select(
        "origin.*",
        utf8("msg_key").alias("key_text"),
        col("partition_no").alias("new_partition_no"),
        col("offset_no").alias("new_offset_no"),
    )
    return with_running_aggregates(
        rekeyed, ["key_text"], ["new_offset_no"], place_in_key=Running.count()
    ).select(
        "partition_no",
        "offset_no",
        "key_text",
        "place_in_key",
        "new_partition_no",
        "new_offset_no",
    )


def tap_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward the worker replies unchanged and aggregate the metrics collected by the tap."""
    workspace = Workspace.temporary(spark)
    metrics = workspace.folder("figures", consumers.TAP_METRICS_SCHEMA)
    replies = Dataset(spark, data_dir).stream("task_replies")
    consumers.tap(
        replies, workspace.log("tapped"), metrics, workspace.reader("tap")
    ).awaitTermination()
    return consumers.aggregate_tap_metrics(metrics)


def worker_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out every status record to every enabled worker in the roster."""
    data = Dataset(spark, data_dir)
    deliveries = jobs.inboxes(Workspace.temporary(spark).locate("output", "inboxes"))
    jobs.deliver_to_workers(
        data.records("task_statuses"), data.table("worker_roster"), deliveries
    )
    return deliveries.read().select(
        "partition_no",
        "offset_no",
        "worker",
        utf8("msg_key").alias("key_text"),
        octet_length("msg_value").alias("n_bytes"),
    )


def json_record_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the task orders as records with JSON keys and values, and import them again."""
    topic = "orders"
    key_schema = "order_id bigint"
    value_schema = "id string, action string"
    log = Workspace.temporary(spark).log(topic)
    orders = Dataset(spark, data_dir).table("task_orders").dropDuplicates(["order_id"])
    renamed_orders = orders.withColumnsRenamed(
        {"task_id": "id", "task_action": "action"}
    )
    typed.export_json(renamed_orders, log, topic, key_schema, value_schema)
    value_json = utf8("msg_value")
    return typed.import_json(log.read(), key_schema, value_schema).select(
        "key.*",
        "value.*",
        array_size(json_object_keys(value_json)).alias("n_fields"),
        value_json.alias("value_json"),
    )


def changelog_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the status topic to the latest record per key and partition."""
    log = Workspace.temporary(spark).log("compacted")
    jobs.compact(Dataset(spark, data_dir).records("task_statuses"), log)
    n_dropped = (col("origin.n_records") - 1).alias("n_dropped")
    compacted = log.read(jobs.MERGED_ORIGIN)
    return compacted.select(
        "partition_no", "offset_no", "ts", *_key_value_as_text(), n_dropped
    )


def request_resend_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by producer retries from the request topics."""
    log = Workspace.temporary(spark).log("requests-once")
    jobs.remove_resends(Dataset(spark, data_dir).records("rpc_requests"), log)
    deduplicated = log.read(jobs.MERGED_ORIGIN)
    return deduplicated.select(
        *POSITION_COLUMNS, "ts", col("origin.n_records").alias("n_copies")
    )


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the partitions of the input topics: size, skew, offset gaps and late records."""
    data = Dataset(spark, data_dir)
    return reports.profile_partitions(
        {name: data.records(name) for name in PROFILED_TABLES}
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag per partition of its request topics."""
    data = Dataset(spark, data_dir)
    return readers.consumer_lag(
        data.records("rpc_requests"), data.table("reader_commits")
    )


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound a consumer group's offset and count the redelivered requests."""
    data = Dataset(spark, data_dir)
    return readers.commit_rewinds(
        data.records("rpc_requests"), data.table("reader_commits")
    )


def key_partition_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changelog keys that moved between partitions and may resolve to a stale value."""
    data = Dataset(spark, data_dir)
    return reports.drifting_keys(
        data.records("count_updates").union(data.records("task_statuses"))
    )


def topic_flow_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reachability between topics via their return topics and detect cycles."""
    return reports.topic_reach(Dataset(spark, data_dir).records("rpc_requests"))


def reply_topic_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the per-call reply topics and flag those that have been idle for a day."""
    data = Dataset(spark, data_dir)
    return reports.private_topics(
        data.records("rpc_requests"), data.records("rpc_replies")
    )


def _key_value_as_text() -> tuple[Column, Column]:
    return utf8("msg_key").alias("key_text"), utf8("msg_value").alias("value_text")
