"""Operators for reading, submitting, updating and replying to tasks and their statuses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from millrace.functions.codecs import json_bytes
from millrace.operators.handlers import handle_typed_requests
from millrace.operators.payloads import MALFORMED, decode_json
from millrace.protocol import (
    CHANGED_STATE,
    INITIAL,
    OK,
    PENDING,
    QUORUM,
    TASK_OUTPUT_TOPIC,
    WORKERS,
)
from millrace.schemas import (
    LOG_ORDER,
    SENT_ORDER,
    STATUS_SCHEMA,
    TASK_SCHEMA,
    project_schema,
)
from millrace.sources.topics import build_records

# The subset of status fields that workers read.
ASSIGNMENT_SCHEMA = project_schema(STATUS_SCHEMA, "id", "action", "state")


def select_task_payloads(decoded: DataFrame) -> DataFrame:
    """Select the payload fields, timestamp and log position of records with a task ID."""
    return decoded.select("payload.*", *SENT_ORDER).filter(isnotnull("id"))


def read_replies(records: DataFrame, *fields: str) -> DataFrame:
    """Return worker replies with a task ID, decoding only ``id`` and the given fields."""
    return select_task_payloads(
        decode_json(records, project_schema(TASK_SCHEMA, "id", *fields))
    )


def read_statuses(records: DataFrame, *fields: str) -> DataFrame:
    """Return statuses with a task ID, decoding only ``id``, ``state`` and the given fields."""
    return select_task_payloads(
        decode_json(records, project_schema(STATUS_SCHEMA, "id", "state", *fields))
    )


def to_status_changelog(decoded: DataFrame) -> DataFrame:
    """Convert decoded statuses to a changelog by record key. A null ``payload`` is a tombstone."""
    is_valid = isnotnull("msg_key") & (col("verdict") != MALFORMED)
    return decoded.filter(is_valid).select(
        "topic", "msg_key", "payload", "ts", *LOG_ORDER
    )


def aggregate_submissions(status_records: DataFrame) -> DataFrame:
    """Return the earliest ``submitted_at`` and ``n_submissions`` for each submitted task ``id``."""
    initial_statuses = read_statuses(status_records).filter(col("state") == INITIAL)
    return initial_statuses.groupBy("id").agg(
        F.min("ts").alias("submitted_at"), count("*").alias("n_submissions")
    )


def quorum_state(n_replies: Column, quorum: int = QUORUM) -> Column:
    """Return OK for at least ``quorum`` replies, otherwise PENDING. Reply content is ignored."""
    return when(n_replies >= quorum, OK).otherwise(PENDING)


def build_initial_statuses(
    tasks: DataFrame, topic: Column, origin: Sequence[str | Column] = ()
) -> DataFrame:
    """Build INITIAL status records from each task's ``id``, ``action`` and ``submitted_at``."""
    empty_replies = array().cast(STATUS_SCHEMA["tasks"].dataType)
    status = struct(
        "id", "action", lit(INITIAL).alias("state"), empty_replies.alias("tasks")
    )
    return build_records(
        tasks,
        topic=topic,
        key=col("id"),
        value=json_bytes(status),
        ts=col("submitted_at"),
        origin=origin,
    )


def set_state(
    decoded: DataFrame, state: str = CHANGED_STATE, topic: str = TASK_OUTPUT_TOPIC
) -> DataFrame:
    """Serialize decoded tasks with a new state and output topic. Null tasks stay null."""
    updated_payload = col("payload").withField("state", lit(state))
    return decoded.withColumns(
        {"topic": lit(topic), "msg_value": json_bytes(updated_payload)}
    )


def fan_out(df: DataFrame, workers: Sequence[str]) -> DataFrame:
    """Explode each row into one row per ``worker``."""
    return df.withColumn("worker", explode(lit(list(workers)).cast("array<string>")))


def build_worker_replies(
    decoded: DataFrame, workers: Sequence[str] = WORKERS
) -> DataFrame:
    """Build an OK reply per worker and INITIAL status. Skip others to avoid a feedback loop."""

    def build_ok_reply(status: Column) -> Column:
        return struct(
            status["id"].alias("id"),
            status["action"].alias("action"),
            lit(OK).alias("state"),
            "worker",
        )

    initial_statuses = decoded.filter(col("payload.state") == INITIAL)
    return handle_typed_requests(
        fan_out(initial_statuses, workers), build_ok_reply, TASK_SCHEMA
    )
