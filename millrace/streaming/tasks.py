"""Streaming task jobs: list explosion, state updates and export, replies, deduplication and roll-up."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnotnull,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from millrace.functions.codecs import json_bytes
from millrace.operators.payloads import (
    MALFORMED,
    decode_json,
    is_json_list,
    parse_valid_json,
)
from millrace.operators.rollup import RollUp, collect_replies
from millrace.operators.tasks import ASSIGNMENT_SCHEMA, set_state, build_worker_replies
from millrace.protocol import CHANGED_STATE, TASK_OUTPUT_TOPIC, WORKERS
from millrace.schemas import (
    ENVELOPE_SCHEMA,
    LOG_ORDER,
    SENT_ORDER,
    TASK_SCHEMA,
    Schema,
    project_schema,
    string_struct,
)
from millrace.sources.folders import BatchFolder
from millrace.sources.rejects import RejectSink
from millrace.sources.scratch import cached
from millrace.sources.topics import TopicLog, build_records
from millrace.streaming.consumers import consume_json, compute_tap_metrics
from millrace.streaming.reader import Reader

LISTED_STATES_SCHEMA = "partition_no int, offset_no bigint, id string, state string"
UNPACKED_ORIGIN_SCHEMA = (
    "partition_no int, offset_no bigint, entry_no int, from_list boolean"
)

# Number of salt buckets that a reply's duplicates are spread over before the final deduplication.
_DEDUP_SALT_BUCKETS = 1_024


def rewrite_states(
    tasks: DataFrame,
    log: TopicLog,
    metrics: BatchFolder,
    rejects: RejectSink,
    reader: Reader,
    state: str = CHANGED_STATE,
    topic: str = TASK_OUTPUT_TOPIC,
) -> StreamingQuery:
    """Copy tasks to another topic with a new state, and write metrics on the processed records."""

    def write_batch(decoded: DataFrame, token: str) -> None:
        log.mirror(set_state(decoded, state, topic), token)
        metrics.append(compute_tap_metrics(decoded), token)

    return consume_json(tasks, TASK_SCHEMA, rejects, reader, write_batch)


def list_states(
    records: DataFrame,
    schema: Schema,
    output: BatchFolder,
    rejects: RejectSink,
    reader: Reader,
) -> StreamingQuery:
    """Write the id and state of every task or status record, without aggregation."""

    def write_batch(decoded: DataFrame, token: str) -> None:
        output.append(decoded.select("partition_no", "offset_no", "payload.*"), token)

    return consume_json(
        records, project_schema(schema, "id", "state"), rejects, reader, write_batch
    )


def serve_tasks(
    statuses: DataFrame,
    replies: TopicLog,
    rejects: RejectSink,
    reader: Reader,
    workers: Sequence[str] = WORKERS,
) -> StreamingQuery:
    """Publish one reply per worker for each INITIAL status. The topic is read and decoded only once."""

    def write_batch(decoded: DataFrame, token: str) -> None:
        replies.append(build_worker_replies(decoded, workers), token)

    return consume_json(statuses, ASSIGNMENT_SCHEMA, rejects, reader, write_batch)


def roll_up(
    replies: DataFrame,
    rollup: RollUp,
    statuses: TopicLog,
    rejects: RejectSink,
    reader: Reader,
) -> StreamingQuery:
    """Publish the task statuses changed by each micro-batch of replies.

    Reply lists are a streaming aggregate, so a micro-batch only reads state for the tasks it contains.
    Malformed records pass through as single-row groups, so the topic is read and parsed only once.
    """
    is_malformed = col("verdict") == MALFORMED
    rejected = when(is_malformed, struct(*ENVELOPE_SCHEMA.names, "verdict")).alias(
        "rejected"
    )
    decoded = decode_json(replies, TASK_SCHEMA).filter(
        is_malformed | isnotnull("payload.id")
    )
    # In a streaming query this is the micro-batch timestamp, which is stable across retries.
    batch_ts = current_timestamp()
    timestamped = decoded.select(
        "payload.*", *SENT_ORDER, rejected, batch_ts.alias("arrival")
    )

    def write_batch(batch: DataFrame, token: str) -> None:
        with cached(batch) as changed:
            rejects.screen(changed.select("rejected.*"), MALFORMED, token=token)
            rollup.publish(changed.filter(isnotnull("id")), statuses, token)

    return reader.start_stateful(
        collect_replies(timestamped, batch_ts, ["rejected"]), write_batch
    )


def unpack_lists(
    records: DataFrame,
    schema: DataType | str,
    log: TopicLog,
    rejects: RejectSink,
    reader: Reader,
    topic: str,
) -> StreamingQuery:
    """Explode JSON lists into one record per entry, preserving the source key and headers.

    A single object is treated as a one-entry list. Null entries are skipped but count toward ``entry_no``.
    """

    def write_batch(decoded: DataFrame, token: str) -> None:
        lists = decoded.withColumn("from_list", is_json_list("msg_value")).drop(
            "msg_value"
        )
        entries = lists.select("*", posexplode("payload").alias("place", "entry"))
        entry_records = build_records(
            entries.filter(isnotnull("entry")).withColumn("entry_no", col("place") + 1),
            topic=lit(topic),
            key=col("msg_key"),
            value=json_bytes(col("entry")),
            headers=col("headers"),
            ts=col("ts"),
            sequence=[*LOG_ORDER, "entry_no"],
            origin=["partition_no", "offset_no", "entry_no", "from_list"],
        )
        log.append(entry_records, token)

    return consume_json(records, schema, rejects, reader, write_batch)


def deduplicate_replies(
    replies: DataFrame, log: TopicLog, reader: Reader
) -> StreamingQuery:
    """Forward one reply per task and worker unchanged, dropping duplicates however late they arrive."""
    parsed = parse_valid_json(replies, string_struct("id", "worker")).select(
        *ENVELOPE_SCHEMA.names, "payload.*"
    )
    salt = pmod(xxhash64("partition_no", "offset_no"), lit(_DEDUP_SALT_BUCKETS))
    # Streaming deduplication only runs after the shuffle, so a salted pass reduces hot-key skew first.
    deduplicated = (
        parsed.filter(isnotnull("id"))
        .withColumn("salt", salt)
        .dropDuplicates(["id", "worker", "salt"])
        .dropDuplicates(["id", "worker"])
    )
    return reader.start_stateful(
        deduplicated.select(ENVELOPE_SCHEMA.names), log.mirror, mode="append"
    )
