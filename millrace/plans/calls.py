"""Plans for the request topics in ``rpc_requests`` and the reply topics in ``rpc_replies``."""

import unicodedata
import uuid
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, struct, when

from millrace.functions.arrays import array_length
from millrace.functions.headers import correlation_id, destination, last_header
from millrace.functions.text import ascii_upper, utf8
from millrace.jobs import loss_model, messages
from millrace.jobs.retries import RETRIED_ORIGIN, retry_calls
from millrace.jobs.takeover import work_until_failure
from millrace.operators.calls import match_replies
from millrace.operators.handlers import REPLY_ORIGIN, Handler, python_handler
from millrace.protocol import (
    ERROR_HEADER,
    PRIVATE_TOPIC_PATTERN,
    RETURN_TOPIC_HEADER,
    SHARED_REPLY_TOPIC,
)
from millrace.reports import calls as reports
from millrace.reports.readers import audit_deliveries
from millrace.schemas import COMMITS_SCHEMA, POSITION_COLUMNS
from millrace.sources.dataset import Dataset
from millrace.streaming.consumers import (
    collect_replies,
    serve_with_dead_letters,
    serve_requests,
)
from millrace.streaming.matching import (
    OUTCOMES_SCHEMA,
    CallMatcher,
    get_latest_outcomes,
)
from millrace.workspace import Workspace

MAX_REQUEST_BYTES = 4096
TRAINING_END = datetime(2025, 3, 13, tzinfo=UTC)


def echo_small(value: Column) -> Column:
    """Echo the request value, setting ``error`` if it exceeds ``MAX_REQUEST_BYTES``."""
    error = when(octet_length(value) > MAX_REQUEST_BYTES, "request too long")
    return struct(value.alias("result"), error.alias("error"))


def request_send(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the outbox's one-way requests."""
    workspace = Workspace.temporary(spark)
    log = workspace.log("requests")
    outbox = Dataset(spark, data_dir).table("outbox_messages")
    messages.send_requests(outbox, log, workspace.unsendable())
    return log.read(messages.MESSAGE_ORIGIN).select(
        "origin.message_id",
        "topic",
        utf8("msg_key").alias("key_text"),
        utf8("msg_value").alias("value_text"),
        last_header(RETURN_TOPIC_HEADER).alias("return_topic"),
        array_length("headers").alias("n_headers"),
    )


def request_worker_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the request stream with a handler that uppercases ASCII text."""
    return _serve_requests(Dataset(spark, data_dir).stream("rpc_requests"), ascii_upper)


def process_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the request stream with a Python handler that applies Unicode NFC normalization."""

    def normalize_nfc(text: str | None) -> str | None:
        return text and unicodedata.normalize("NFC", text)

    return _serve_requests(
        Dataset(spark, data_dir).stream("rpc_requests"), python_handler(normalize_nfc)
    )


def request_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the outbox's RPC calls to a handler that uppercases text, and collect the replies."""
    workspace = Workspace.temporary(spark)
    return messages.make_calls(
        Dataset(spark, data_dir).table("outbox_messages"),
        ascii_upper,
        workspace.log("requests"),
        workspace.log("replies"),
        workspace.unsendable(),
        token=uuid.uuid4().hex,
    ).drop("reply_partition_no", "reply_offset_no")


def shared_inbox_calls(
    spark: SparkSession, data_dir: str, inbox: str = SHARED_REPLY_TOPIC
) -> DataFrame:
    """Send the outbox's RPC calls using a reply topic shared with other callers."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.temporary(spark)
    existing_replies = dataset.log("rpc_replies").subscribe([inbox])
    return messages.make_calls(
        dataset.table("outbox_messages"),
        ascii_upper,
        workspace.log("requests"),
        workspace.log("replies", follows=existing_replies),
        workspace.unsendable(),
        token=uuid.uuid4().hex,
        reply_topic=inbox,
    ).drop("request_text")


def reply_topics_collect(
    spark: SparkSession, data_dir: str, pattern: str = PRIVATE_TOPIC_PATTERN
) -> DataFrame:
    """Merge per-call reply topics into one topic and return each record's old and new position."""
    workspace = Workspace.temporary(spark)
    log = workspace.log("collected")
    replies = Dataset(spark, data_dir).log("rpc_replies")
    collect_replies(
        replies.stream(pattern), log, workspace.reader("collector")
    ).awaitTermination()
    return log.read(REPLY_ORIGIN).select(
        "origin.*",
        "ts",
        utf8("msg_key").alias("key_text"),
        utf8("msg_value").alias("value_text"),
        col("partition_no").alias("new_partition_no"),
        col("offset_no").alias("new_offset_no"),
    )


def request_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls committed without a reply, and answered calls that a restart would reprocess."""
    commits = Dataset(spark, data_dir).table("reader_commits")
    return audit_deliveries(*_read_rpc_records(spark, data_dir), commits)


def handler_failure_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each request partition with :func:`echo_small`, stopping at its first failure."""
    workspace = Workspace.temporary(spark)
    requests = Dataset(spark, data_dir).records("rpc_requests")
    commit_log = workspace.folder("commits", COMMITS_SCHEMA)
    return work_until_failure(
        requests, echo_small, workspace.log("replies"), commit_log
    )


def request_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the request stream with :func:`echo_small`, routing failures to dead-letter topics."""
    workspace = Workspace.temporary(spark)
    replies = workspace.log("replies")
    dead_letters = workspace.log("dead-letters")
    requests = Dataset(spark, data_dir).stream("rpc_requests")
    serve_with_dead_letters(
        requests, echo_small, replies, dead_letters, workspace.reader("service")
    ).awaitTermination()
    output_records = replies.read(REPLY_ORIGIN).union(dead_letters.read(REPLY_ORIGIN))
    return output_records.select(
        "origin.*",
        col("topic").alias("sent_to"),
        octet_length("msg_value").alias("n_bytes"),
        correlation_id().alias("correlation_id"),
        last_header(ERROR_HEADER).alias("error"),
    )


def header_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each request's routing headers and resolve its reply destination."""
    requests = Dataset(spark, data_dir).records("rpc_requests")
    return requests.select(
        *POSITION_COLUMNS,
        last_header(RETURN_TOPIC_HEADER).alias("return_topic"),
        correlation_id().alias("correlation_id"),
        destination().alias("destination"),
    )


def reply_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each recorded call to its first reply."""
    return match_replies(*_read_rpc_records(spark, data_dir)).select(
        *POSITION_COLUMNS,
        "correlation_id",
        "return_topic",
        "answered",
        "reply_text",
        "replied_at",
    )


def reply_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the request and reply streams with a one-minute timeout."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.temporary(spark)
    outcomes = workspace.folder("outcomes", OUTCOMES_SCHEMA)
    matcher = CallMatcher(patience=timedelta(0))
    requests = dataset.stream("rpc_requests")
    replies = dataset.stream("rpc_replies")
    matcher.start(
        requests, replies, outcomes, workspace.reader("matcher")
    ).awaitTermination()
    return get_latest_outcomes(outcomes.read())


def request_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send one retry for each call that has had no reply for five minutes."""
    requests, replies = _read_rpc_records(spark, data_dir)
    log = Workspace.temporary(spark).log("requests", follows=requests)
    retry_calls(requests, replies, log)
    return log.read(RETRIED_ORIGIN).select(
        "topic",
        destination().alias("return_topic"),
        correlation_id().alias("correlation_id"),
        "origin.*",
        utf8("msg_value").alias("request_text"),
    )


def reply_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every reply as used, duplicate, misrouted, orphan or uncorrelated."""
    return reports.audit_replies(*_read_rpc_records(spark, data_dir))


def correlation_id_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find correlation IDs reused by different requests with the same return topic."""
    return reports.reused_routes(Dataset(spark, data_dir).records("rpc_requests"))


def service_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily total calls, answered calls and exact latency percentiles per service."""
    return reports.daily_latency(*_read_rpc_records(spark, data_dir))


def reply_latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's latency percentiles over its whole history."""
    return reports.estimate_latency(*_read_rpc_records(spark, data_dir))


def reply_latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each service's base and per-byte latency, for setting timeouts by request size."""
    return reports.fit_latency(*_read_rpc_records(spark, data_dir))


def calls_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each service's daily peak number of in-flight calls."""
    return reports.peak_waiting(*_read_rpc_records(spark, data_dir))


def request_timeout_model(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on calls before ``training_end`` to predict missing replies, and score the rest."""
    workspace = Workspace.temporary(spark)
    scores = loss_model.train_and_score(
        *_read_rpc_records(spark, data_dir),
        training_end,
        workspace.table("loss-model", loss_model.LOSS_MODEL),
        workspace.folder("loss-errors", loss_model.LOSS_ERRORS),
    )
    return scores.drop("baseline")


def _serve_requests(requests: DataFrame, handler: Handler) -> DataFrame:
    workspace = Workspace.temporary(requests.sparkSession)
    log = workspace.log("replies")
    serve_requests(
        requests, handler, log, workspace.reader("service")
    ).awaitTermination()
    return log.read(REPLY_ORIGIN).select(
        "origin.*",
        col("topic").alias("reply_topic"),
        utf8("msg_value").alias("reply_text"),
        correlation_id().alias("correlation_id"),
    )


def _read_rpc_records(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return dataset.records("rpc_requests"), dataset.records("rpc_replies")
