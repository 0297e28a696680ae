"""Jobs that publish an outbox table as plain messages, keyed messages, one-way requests or calls.

Outbox exports are at-least-once, so every job here deduplicates rows before sending. ``token`` is
an idempotency token: rerunning a job with the same token sends no duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnotnull, isnull, lit

from millrace.functions.headers import header_list
from millrace.functions.ids import stable_uuid
from millrace.functions.text import utf8
from millrace.operators.calls import ROUTE, calls, routed_replies
from millrace.operators.handlers import Handler, handle_text_requests
from millrace.operators.keyed import first_per_key
from millrace.protocol import (
    CORRELATION_HEADER,
    MESSAGE_TOPIC,
    NO_REPLY,
    PRIVATE_TOPIC_PREFIX,
    RETURN_TOPIC_HEADER,
)
from millrace.sources.folders import BatchFolder
from millrace.sources.topics import FolderLog, TopicLog, build_records

MESSAGE_ORIGIN = "message_id bigint"


def publish_messages(
    outbox: DataFrame,
    log: TopicLog,
    topic: str = MESSAGE_TOPIC,
    token: str | None = None,
) -> None:
    """Append every message body to one topic, without a key or headers."""
    log.append(_to_message_records(_deduplicate(outbox), topic=lit(topic)), token)


def route_messages(
    outbox: DataFrame,
    log: TopicLog,
    dead_letters: BatchFolder,
    token: str | None = None,
) -> None:
    """Append each message to its target topic, preserving creation order per key."""
    records = _to_message_records(
        _filter_routable(outbox, dead_letters, token),
        topic=col("topic"),
        key=col("routing_key"),
        sequence=["created_at", "message_id"],
    )
    log.append(records, token)


def send_requests(
    outbox: DataFrame,
    log: TopicLog,
    dead_letters: BatchFolder,
    token: str | None = None,
) -> None:
    """Send messages that don't await a reply, with their return topic in a header."""
    one_way = outbox.filter(~col("wants_reply").eqNullSafe(True))
    headers = header_list(
        {RETURN_TOPIC_HEADER: coalesce("return_topic", lit(NO_REPLY))}
    )
    messages = _filter_routable(one_way, dead_letters, token)
    log.append(
        _to_message_records(messages, topic=col("topic"), headers=headers), token
    )


def send_calls(
    outbox: DataFrame,
    log: TopicLog,
    dead_letters: BatchFolder,
    token: str,
    reply_topic: str | None = None,
) -> DataFrame | None:
    """Send messages that await a reply, each with a correlation id and a return topic.

    The return topic is ``reply_topic`` if given, otherwise a new private topic per call. The
    correlation id is derived from the token and the message id, so it is stable across reruns.
    """
    routable = _filter_routable(outbox.filter("wants_reply"), dead_letters, token)
    messages = routable.withColumn(
        "call_id", stable_uuid(f"calls/{token}", col("message_id"))
    )
    private_topic = concat(lit(PRIVATE_TOPIC_PREFIX), "call_id")
    headers = header_list(
        {
            CORRELATION_HEADER: col("call_id"),
            RETURN_TOPIC_HEADER: lit(reply_topic) if reply_topic else private_topic,
        }
    )
    return log.append(
        _to_message_records(messages, topic=col("topic"), headers=headers), token
    )


def make_calls(
    outbox: DataFrame,
    handler: Handler,
    request_log: FolderLog,
    reply_log: FolderLog,
    dead_letters: BatchFolder,
    token: str,
    reply_topic: str | None = None,
) -> DataFrame:
    """Send calls, process them with the handler, and join each message to its stored reply.

    A shared ``reply_topic`` is read from the earliest offset, ignoring other callers' replies.
    Every correlation id is new and has a single reply, so a plain join is sufficient.
    """
    sent = send_calls(outbox, request_log, dead_letters, token, reply_topic)
    reply_records = reply_log.append(
        handle_text_requests(sent, handler), f"{token}/replies"
    )
    if reply_topic:
        reply_records = reply_log.history().filter(col("topic") == reply_topic)
    replies = routed_replies(reply_records).select(
        *ROUTE,
        utf8("msg_value").alias("reply_text"),
        col("partition_no").alias("reply_partition_no"),
        col("offset_no").alias("reply_offset_no"),
    )
    if reply_topic:
        # Other callers may reuse an id any number of times, so deduplicate their replies map-side.
        replies = first_per_key(
            replies, ROUTE, ["reply_offset_no", "reply_partition_no"]
        )
    joined = calls(sent).join(replies, list(ROUTE), "left")
    return joined.select(
        "origin.message_id",
        "topic",
        "correlation_id",
        "return_topic",
        utf8("msg_value").alias("request_text"),
        isnotnull("reply_offset_no").alias("answered"),
        "reply_text",
        "reply_partition_no",
        "reply_offset_no",
    )


def _deduplicate(outbox: DataFrame) -> DataFrame:
    return outbox.distinct()


def _filter_routable(
    outbox: DataFrame, dead_letters: BatchFolder, token: str | None
) -> DataFrame:
    """Deduplicate messages, write those without a topic to ``dead_letters`` and return the rest."""
    dead_letters.append(_deduplicate(outbox.filter(isnull("topic"))), token)
    return _deduplicate(outbox.filter(isnotnull("topic")))


def _to_message_records(messages: DataFrame, **envelope) -> DataFrame:
    return build_records(
        messages,
        value=col("body"),
        ts=col("created_at"),
        origin=["message_id"],
        **envelope,
    )
