"""Stateless stream consumers: record decoding, pass-through taps, and request handling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, StructType

from millrace.functions.arrays import array_length
from millrace.functions.headers import correlation_id, destination
from millrace.functions.text import byte_length, utf8
from millrace.operators.handlers import (
    Handler,
    dead_letter_records,
    reply_records,
    handle_text_requests,
    handle_typed_requests,
)
from millrace.operators.payloads import DECODED, MALFORMED, decode_json
from millrace.operators.projection import evaluate_once
from millrace.protocol import COLLECTED_REPLY_TOPIC
from millrace.schemas import ENVELOPE_SCHEMA, POSITION_COLUMNS, Schema
from millrace.sources.folders import BatchFolder
from millrace.sources.rejects import RejectSink
from millrace.sources.scratch import cached
from millrace.sources.topics import TopicLog, build_records
from millrace.streaming.reader import BatchWriter, Reader

TEXT_RECORDS_SCHEMA = (
    "partition_no int, offset_no bigint, key_text string, value_text string"
)
TAP_METRICS_SCHEMA = (
    "n_records bigint, n_null_values bigint, n_with_headers bigint, value_bytes bigint, "
    "first_ts timestamp, last_ts timestamp"
)
TAP_OBSERVATION = "tap"

_HANDLER_RESULT_SCHEMA = (
    StructType([*ENVELOPE_SCHEMA]).add("result", "binary").add("error", "string")
)


def consume_text(
    records: DataFrame, output: BatchFolder, reader: Reader
) -> StreamingQuery:
    """Write each record exactly once, with its key and value decoded as UTF-8."""
    decoded_df = records.select(
        "partition_no",
        "offset_no",
        utf8("msg_key").alias("key_text"),
        utf8("msg_value").alias("value_text"),
    )
    return reader.start(decoded_df, output.append)


def consume_json(
    records: DataFrame,
    schema: DataType | str,
    rejects: RejectSink,
    reader: Reader,
    writer: BatchWriter,
) -> StreamingQuery:
    """Decode each micro-batch once, send malformed records to ``rejects``, and write the rest."""

    def write_batch(batch_df: DataFrame, token: str) -> None:
        with cached(batch_df) as decoded_df:
            writer(rejects.screen(decoded_df, MALFORMED, token=token), token)

    return reader.start(decode_json(records, schema), write_batch)


def serve_requests(
    requests: DataFrame, handler: Handler, reply_log: TopicLog, reader: Reader
) -> StreamingQuery:
    """Apply a text handler to each request and route the results by the request's headers.

    A handler error fails the query before any output from that micro-batch is published.
    """
    return reader.start(handle_text_requests(requests, handler), reply_log.append)


def serve_with_dead_letters(
    requests: DataFrame,
    handler: Handler,
    reply_log: TopicLog,
    dead_letter_log: TopicLog,
    reader: Reader,
) -> StreamingQuery:
    """Serve requests, sending failed ones to a dead-letter log instead of failing the query.

    ``handler`` takes a request's bytes and returns a struct of ``result`` and ``error``. Dead
    letters keep their headers, so reprocessing them later still replies to the original callers.
    """
    # Handler failures may be nondeterministic, so both writes derive from one persisted result.
    results_folder = reader.folder("outcomes", _HANDLER_RESULT_SCHEMA)

    def write_batch(batch_df: DataFrame, token: str) -> None:
        results_df = evaluate_once(
            batch_df, outcome=handler(col("msg_value"))
        ).withColumns(
            {
                "result": col("outcome.result").cast("binary"),
                "error": col("outcome.error"),
                "msg_value": when(isnotnull("outcome.error"), col("msg_value")),
            }
        )
        stored_df = results_folder.append(results_df, token).withColumn(
            "reply_topic", destination()
        )
        dead_letter_log.append(dead_letter_records(stored_df), token)
        reply_log.append(reply_records(stored_df.filter(isnull("error"))), token)

    return reader.start(requests, write_batch)


def serve_typed(
    records: DataFrame,
    handler: Handler,
    input_schema: Schema,
    output_schema: Schema,
    reply_log: TopicLog,
    rejects: RejectSink,
    reader: Reader,
) -> StreamingQuery:
    """Apply a handler to each JSON object and publish the results to ``<topic>_return``."""

    def write_batch(decoded_df: DataFrame, token: str) -> None:
        valid_df = decoded_df.filter(col("verdict") == DECODED)
        reply_log.append(handle_typed_requests(valid_df, handler, output_schema), token)

    return consume_json(records, input_schema, rejects, reader, write_batch)


def collect_replies(
    replies: DataFrame,
    log: TopicLog,
    reader: Reader,
    topic: str = COLLECTED_REPLY_TOPIC,
) -> StreamingQuery:
    """Merge reply topics into a single topic keyed by correlation id, preserving record order."""
    records = build_records(
        replies,
        topic=lit(topic),
        key=correlation_id(),
        value=col("msg_value"),
        headers=col("headers"),
        ts=col("ts"),
        sequence=POSITION_COLUMNS,
        origin=POSITION_COLUMNS,
    )
    return reader.start(records, log.append)


def tap(
    records: DataFrame, log: TopicLog, metrics_folder: BatchFolder, reader: Reader
) -> StreamingQuery:
    """Forward records unchanged and report metrics on them.

    Each micro-batch's metrics go to the session's streaming query listeners as the observation
    ``tap``. Listeners can miss or repeat a batch, so the metrics are also persisted exactly once.
    """

    def write_batch(batch_df: DataFrame, token: str) -> None:
        with cached(batch_df) as cached_df:
            log.mirror(cached_df, token)
            metrics_folder.append(compute_tap_metrics(cached_df), token)

    return reader.start(
        records.observe(TAP_OBSERVATION, *_metric_columns()), write_batch
    )


def compute_tap_metrics(records: DataFrame) -> DataFrame:
    """Compute a single row of tap metrics for the given records."""
    return records.agg(*_metric_columns())


def aggregate_tap_metrics(metrics_folder: BatchFolder) -> DataFrame:
    """Aggregate the metrics of all micro-batches so far into a single row."""
    counters = ("n_records", "n_null_values", "n_with_headers", "value_bytes")
    return metrics_folder.read().agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in counters),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def _metric_columns() -> list[Column]:
    return [
        count("*").alias("n_records"),
        count_if(isnull("msg_value")).alias("n_null_values"),
        count_if(array_length("headers") > 0).alias("n_with_headers"),
        coalesce(F.sum(byte_length("msg_value")), lit(0)).alias("value_bytes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ]
