"""Schemas for the record envelope and JSON payloads, and sort keys for ordering records."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

Schema = StructType | str


def as_struct(schema: Schema) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def string_struct(*names: str) -> StructType:
    """Build a struct of nullable string fields."""
    return StructType([StructField(name, StringType()) for name in names])


def project_schema(schema: Schema, *names: str) -> StructType:
    """Prune a schema to the named fields, so that the JSON parser skips the rest."""
    full_schema = as_struct(schema)
    return StructType([full_schema[name] for name in names])


HEADERS_TYPE = ArrayType(
    StructType().add("hdr_key", StringType()).add("hdr_value", BinaryType())
)

ENVELOPE_SCHEMA = (
    StructType()
    .add("topic", StringType())
    .add("partition_no", IntegerType())
    .add("offset_no", LongType())
    .add("ts", TimestampType())
    .add("msg_key", BinaryType())
    .add("msg_value", BinaryType())
    .add("headers", HEADERS_TYPE)
)

TASK_SCHEMA = string_struct("id", "action", "state", "worker")
STATUS_SCHEMA = string_struct("id", "action", "state").add(
    "tasks", ArrayType(TASK_SCHEMA)
)
# Pruned status schema for consumers that only need the reply count or each worker and state.
STATUS_SUMMARY_SCHEMA = string_struct("id", "action", "state").add(
    "tasks", ArrayType(project_schema(TASK_SCHEMA, "state", "worker"))
)

OUTBOX_SCHEMA = (
    "message_id bigint, created_at timestamp, topic string, routing_key string, body string, "
    "return_topic string, wants_reply boolean"
)
TASK_ORDERS_SCHEMA = (
    "order_id bigint, ordered_at timestamp, task_id string, task_action string"
)
WORD_LOOKUPS_SCHEMA = "lookup_id bigint, asked_at timestamp, word string"
COMMITS_SCHEMA = "group_name string, topic string, partition_no int, next_offset bigint, committed_at timestamp"
ROSTER_SCHEMA = "worker string, enabled boolean"

# Columns that uniquely identify a record.
POSITION_COLUMNS = ("topic", "partition_no", "offset_no")
# Send order within a topic. Partition and offset break timestamp ties.
SENT_ORDER = ("ts", "partition_no", "offset_no")
# Changelog order, in which later records supersede earlier ones regardless of timestamp.
LOG_ORDER = ("offset_no", "partition_no")
