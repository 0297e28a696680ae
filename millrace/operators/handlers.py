"""Apply user-defined handlers to records and route the results.

A handler maps a column to a column, so one built from native Spark functions runs entirely in the
JVM. :func:`python_handler` wraps any plain Python function. Spark may retry a task, so handlers
with side effects get at-least-once semantics.
"""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from millrace.functions.codecs import json_bytes
from millrace.functions.headers import correlation_id, destination, header_list
from millrace.functions.text import utf8
from millrace.operators.projection import evaluate_once
from millrace.protocol import (
    CORRELATION_HEADER,
    DEAD_LETTER_SUFFIX,
    ERROR_HEADER,
    RETURN_SUFFIX,
)
from millrace.schemas import POSITION_COLUMNS, Schema, as_struct, string_struct
from millrace.sources.topics import build_records

Handler = Callable[[Column], Column]

# A reply's origin is the log position of its request.
REPLY_ORIGIN = "topic string, partition_no int, offset_no bigint"
# Return schema for handlers that report errors instead of raising them.
ATTEMPT_SCHEMA = string_struct("result", "error")


def python_handler(
    function: Callable[[Any], Any], schema: DataType | str = "string"
) -> Handler:
    """Wrap a single-argument function as an Arrow UDF. Structs are passed and returned as dicts."""
    return_type = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_type = to_arrow_type(return_type)

    def handle(values: pa.Array) -> pa.Array:
        return pa.array([function(value) for value in values.to_pylist()], arrow_type)

    return arrow_udf(handle, return_type).asNondeterministic()


def python_try_handler(function: Callable[[str | None], str | None]) -> Handler:
    """Wrap a text function that may raise as a handler from bytes to :data:`ATTEMPT_SCHEMA`."""

    def try_call(text: str | None) -> dict[str, str | None]:
        try:
            return {"result": function(text)}
        except Exception as error:
            return {"error": repr(error)}

    handler = python_handler(try_call, ATTEMPT_SCHEMA)
    return lambda value: handler(utf8(value))


def handle_text_requests(requests: DataFrame, handler: Handler) -> DataFrame:
    """Handle every text request, even if it expects no reply, and route the results by header."""
    result = handler(utf8("msg_value"))
    return reply_records(
        evaluate_once(requests, result=result, reply_topic=destination())
    )


def handle_typed_requests(
    decoded: DataFrame, handler: Handler, output_schema: Schema
) -> DataFrame:
    """Handle each decoded ``payload`` and route the JSON result to ``<topic>_return``."""
    handled = evaluate_once(decoded, output=handler(col("payload")))
    output = col("output")
    fields = [
        output[f.name].cast(f.dataType).alias(f.name) for f in as_struct(output_schema)
    ]
    routed = handled.where(output.isNotNull()).withColumns(
        {
            "result": json_bytes(struct(*fields)),
            "reply_topic": concat("topic", lit(RETURN_SUFFIX)),
        }
    )
    return _to_reply_records(routed)


def reply_records(handled: DataFrame) -> DataFrame:
    """Build a reply for each record that has both a ``result`` and a ``reply_topic``."""
    return _to_reply_records(
        handled.where(isnotnull("result") & isnotnull("reply_topic"))
    )


def dead_letter_records(attempts: DataFrame) -> DataFrame:
    """Build a dead-letter copy of each request with an ``error``, routed to ``<topic>_dead``."""
    error_headers = header_list({ERROR_HEADER: col("error")})
    return build_records(
        attempts.where(isnotnull("error")),
        topic=concat("topic", lit(DEAD_LETTER_SUFFIX)),
        key=col("msg_key"),
        value=col("msg_value"),
        headers=concat(coalesce("headers", array()), error_headers),
        ts=col("ts"),
        origin=POSITION_COLUMNS,
    )


def _to_reply_records(routed: DataFrame) -> DataFrame:
    """Build unkeyed replies, propagating only the correlation id from the request headers."""
    return build_records(
        routed,
        topic=col("reply_topic"),
        value=col("result"),
        headers=header_list({CORRELATION_HEADER: correlation_id()}),
        origin=POSITION_COLUMNS,
    )
