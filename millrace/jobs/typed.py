"""Read and write typed rows in JSON topics. Schemas are supplied by the caller, never inferred."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from millrace.functions.codecs import json_bytes
from millrace.operators.handlers import Handler, handle_typed_requests
from millrace.operators.payloads import (
    DECODED,
    MALFORMED,
    decode_json,
    parse_valid_json,
)
from millrace.schemas import ENVELOPE_SCHEMA, Schema, as_struct
from millrace.sources.rejects import RejectSink
from millrace.sources.scratch import materialize
from millrace.sources.tables import VersionedTable, TableSpec
from millrace.sources.topics import TopicLog, build_records

_POSITION_COLUMNS = ("partition_no", "offset_no")


def export_json(
    df: DataFrame, log: TopicLog, topic: str, key_schema: Schema, value_schema: Schema
) -> None:
    """Write each row as a record whose key and value are JSON objects with the given schemas."""

    def encode_json(schema: Schema) -> Column:
        fields = [col(f.name).cast(f.dataType).alias(f.name) for f in as_struct(schema)]
        return json_bytes(struct(*fields))

    log.append(
        build_records(
            df,
            topic=lit(topic),
            key=encode_json(key_schema),
            value=encode_json(value_schema),
        )
    )


def import_json(
    records: DataFrame, key_schema: Schema, value_schema: Schema
) -> DataFrame:
    """Add the decoded structs ``key`` and ``value``, plus ``key_verdict`` and ``value_verdict``."""
    with_key = decode_json(records, key_schema, source="msg_key", into="key")
    with_key = with_key.withColumnRenamed("verdict", "key_verdict")
    decoded = decode_json(with_key, value_schema, into="value")
    return decoded.withColumnRenamed("verdict", "value_verdict")


def typed_table_spec(schema: Schema) -> TableSpec:
    """Return the table spec for :func:`load_json`: partition, offset and the payload fields."""
    return TableSpec(
        StructType(
            [*(ENVELOPE_SCHEMA[name] for name in _POSITION_COLUMNS), *as_struct(schema)]
        ),
        _POSITION_COLUMNS,
    )


def load_json(
    records: DataFrame, schema: Schema, table: VersionedTable, rejects: RejectSink
) -> DataFrame:
    """Load a topic's JSON objects into a table; return each record's payload and ``verdict``."""
    decoded = decode_json(records, schema)
    malformed_value = when(col("verdict") == MALFORMED, col("msg_value"))
    decoded = materialize(decoded.withColumn("msg_value", malformed_value))
    valid_records = rejects.screen(decoded, MALFORMED).filter(col("verdict") == DECODED)
    table.replace(valid_records.select(*_POSITION_COLUMNS, "payload.*"))
    return decoded.select(*_POSITION_COLUMNS, "verdict", "payload")


def apply_typed_handler(
    records: DataFrame,
    handler: Handler,
    input_schema: Schema,
    output_schema: Schema,
    log: TopicLog,
) -> None:
    """Apply a handler to each JSON object and publish the results. On error, publish nothing."""
    log.append(
        handle_typed_requests(
            parse_valid_json(records, input_schema), handler, output_schema
        )
    )
