"""Aggregate worker replies into task statuses.

Every published status contains its task's full list of replies, in send order. Replies are
serialized to JSON and partially aggregated map-side before the shuffle, so even for a reused id
the reducer only has to concatenate the fragments.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    exists,
    explode,
    format_string,
    get,
    greatest,
    ifnull,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from millrace.functions.arrays import array_length
from millrace.functions.codecs import json_text
from millrace.functions.times import floor_time
from millrace.operators.keyed import last_per_key
from millrace.operators.payloads import parse_valid_json
from millrace.operators.projection import evaluate_once
from millrace.operators.running import Running, with_running_aggregates
from millrace.operators.tasks import quorum_state
from millrace.protocol import QUORUM, STATUS_TOPIC
from millrace.schemas import LOG_ORDER, SENT_ORDER, STATUS_SUMMARY_SCHEMA, TASK_SCHEMA
from millrace.sources.scratch import cached, materialize
from millrace.sources.topics import TopicLog, build_records

# A task's status updates are chunked so that multiple Spark tasks can write them in parallel.
_UPDATES_PER_CHUNK = 32


@dataclass(frozen=True)
class RollUp:
    """A policy for publishing statuses for new replies. Defaults to the latest status per task.

    Attributes:
        merges: A predicate on the timestamps of two consecutive new replies. If true, the first
            update is merged into the second. If unset, all updates are merged.
        max_status_bytes: Maximum status size. Exceeding it fails the job with the task id in the
            error. Set it to the topic's maximum record size.
    """

    quorum: int = QUORUM
    topic: str = STATUS_TOPIC
    merges: Callable[[Column, Column], Column] | None = None
    max_status_bytes: int = 1 << 30

    @classmethod
    def every_reply(cls, **settings) -> "RollUp":
        """Create a policy that publishes a status after each reply."""
        return cls(merges=lambda ts, next_ts: lit(False), **settings)

    @classmethod
    def every(cls, interval: timedelta, **settings) -> "RollUp":
        """Create a policy that publishes a status per task and send-time window with new replies."""

        def is_same_interval(ts: Column, next_ts: Column) -> Column:
            return floor_time(ts, interval) == floor_time(next_ts, interval)

        return cls(merges=is_same_interval, **settings)

    def publish(
        self, tasks: DataFrame, log: TopicLog, token: str | None = None
    ) -> DataFrame | None:
        """Append statuses for the tasks returned by :func:`collect_replies`.

        Each status includes all previously counted replies, even if new ones arrive out of order,
        so a task's reply list grows monotonically.
        """
        if self.merges is None:
            changed = tasks.filter(exists("entries", lambda entry: entry.is_new))
            sent_at = element_at("entries", -1).ts
            return log.append(
                self.records(changed, col("entries.json"), sent_at), token
            )
        with cached(self._chunks(tasks)) as chunks:
            updates = chunks.orderBy("id", "chunk").withColumn("last", explode("lasts"))
            included = F.filter(
                "entries", lambda entry, i: ~entry.is_new | (i <= col("last"))
            )
            sent_at = get("entries", col("last")).ts
            options = {"sequence": ["last"], "presorted": True}
            return log.append(
                self.records(updates, included["json"], sent_at, **options), token
            )

    def records(
        self, tasks: DataFrame, replies: Column, ts: Column, **options
    ) -> DataFrame:
        """Build a status record for each ``id`` from an array of its JSON-encoded replies."""
        state = quorum_state(array_size(replies), self.quorum).alias("state")
        prefix = regexp_replace(json_text(struct("id", state)), r"\}\z", ',"tasks":[')
        status_json = concat(prefix, array_join(replies, ",", "null"), lit("]}"))
        error_message = format_string(
            "the status of task %s is too large for one record", "id"
        )
        within_limit = octet_length("status") <= self.max_status_bytes
        return build_records(
            evaluate_once(tasks, status=status_json),
            topic=lit(self.topic),
            key=col("id"),
            value=when(within_limit, col("status")).otherwise(
                raise_error(error_message)
            ),
            ts=ts,
            **options,
        )

    def _chunks(self, tasks: DataFrame) -> DataFrame:
        """Chunk each task's updates. ``lasts`` indexes the replies that trigger a status."""
        indexed = transform(
            "entries", lambda e, i: e.withField("at", i).dropFields("json")
        )
        new_entries = col("new")

        def index_if_published(entry: Column, index: Column) -> Column:
            next_entry = get(new_entries, index + 1)
            return when(
                next_entry.isNull() | ~self.merges(entry.ts, next_entry.ts), entry.at
            )

        df = evaluate_once(tasks, new=F.filter(indexed, lambda entry: entry.is_new))
        df = evaluate_once(
            df, lasts=array_compact(transform(new_entries, index_if_published))
        )
        start, size = lit(1), lit(_UPDATES_PER_CHUNK)
        chunk_start = explode(
            sequence(start, greatest(start, array_size("lasts")), size)
        )
        chunks = df.select("id", "entries", "lasts", chunk_start.alias("chunk"))
        return chunks.withColumn("lasts", F.slice("lasts", col("chunk"), size))


def collect_replies(
    replies: DataFrame, current: Column | None = None, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Collect the replies for each ``id`` into ``entries``, in send order. Supports streaming.

    Each entry holds the reply's timestamp, log position and ``json``. ``is_new`` is true if the
    reply's ``arrival`` column equals ``current``, or if ``current`` is omitted.
    """
    if current is None:
        replies, current = replies.withColumn("arrival", lit(0)), lit(0)
    entry = struct(
        *SENT_ORDER, json_text(struct(*TASK_SCHEMA.names)).alias("json"), "arrival"
    )
    tasks = replies.groupBy("id", *extra_keys).agg(
        sort_array(collect_list(entry)).alias("all")
    )

    def flag_new(item: Column) -> Column:
        return item.withField("is_new", item.arrival == current).dropFields("arrival")

    return evaluate_once(tasks, entries=transform("all", flag_new)).drop("all")


def status_history(replies: DataFrame, quorum: int = QUORUM) -> DataFrame:
    """Add the running ``n_tasks`` and ``task_state`` to each reply, without collecting arrays."""
    numbered = with_running_aggregates(
        materialize(replies), ["id"], SENT_ORDER, n_tasks=Running.count()
    )
    return numbered.withColumn("task_state", quorum_state(col("n_tasks"), quorum))


def published_statuses(records: DataFrame) -> DataFrame:
    """Parse a status topic into summaries, with each status's reply count in ``n_tasks``."""
    statuses = parse_valid_json(records, STATUS_SUMMARY_SCHEMA).select(
        "payload.*", *SENT_ORDER
    )
    return statuses.withColumn("n_tasks", array_length("tasks").cast("long"))


def latest_rollups(records: DataFrame) -> DataFrame:
    """Return the latest status per key, with its ``replies`` formatted as a string."""
    changes = records.select("msg_key", "msg_value", *SENT_ORDER)
    latest = last_per_key(changes, ["msg_key"], LOG_ORDER)
    return published_statuses(latest).select(
        "id", "action", "state", "n_tasks", format_replies()
    )


def format_replies() -> Column:
    """Format ``tasks`` as a ``replies`` column of ``worker:state,...``, with nulls left empty."""

    def format_reply(task: Column) -> Column:
        return concat_ws(":", ifnull(task.worker, lit("")), ifnull(task.state, lit("")))

    return array_join(transform("tasks", format_reply), ",").alias("replies")
