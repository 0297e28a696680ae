"""Timeout alerts for tasks that don't reach their reply quorum by the deadline."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.codecs import json_bytes
from millrace.functions.times import MILLISECOND, MINUTE, to_micros, shift_time
from millrace.operators.keyed import last_per_key
from millrace.operators.payloads import parse_valid_json
from millrace.operators.tasks import read_replies, read_statuses
from millrace.protocol import INITIAL, QUORUM
from millrace.schemas import LOG_ORDER
from millrace.sources.topics import TopicLog, build_records
from millrace.streaming.keyed_state import Step, fold_by_key, prefilter_top_n
from millrace.streaming.reader import Reader

ALERT_TOPIC = "task-timeouts"
ALERT_SCHEMA = "struct<id: string, submitted_at: timestamp, deadline_at: timestamp, n_in_time: int>"

_ALERT_CHANGES_SCHEMA = "id string, alert struct<submitted: long, n_in_time: int>"


@dataclass(frozen=True)
class TimeoutMonitor:
    """Publishes alerts as a changelog keyed by task id.

    Event time determines whether a reply meets the deadline. Alerts fire on processing time, so
    producer clock skew cannot trigger them early. Records that arrive after an alert has fired are
    still processed: they update the alert or retract it with a tombstone (null value).

    Attributes:
        patience: How long to wait for replies after a submission arrives, in processing time. It
            should cover the timeout plus the reply stream's lag. Use zero if the input is complete.
    """

    timeout: timedelta = MINUTE
    patience: timedelta = 2 * MINUTE
    quorum: int = QUORUM
    topic: str = ALERT_TOPIC

    def start(
        self, statuses: DataFrame, replies: DataFrame, alerts: TopicLog, reader: Reader
    ) -> StreamingQuery:
        """Start monitoring the status and reply streams for timeouts."""

        def to_events(records: DataFrame, is_reply: bool) -> DataFrame:
            sent_micros = unix_micros("ts").alias("sent")
            return records.select("id", sent_micros, lit(is_reply).alias("is_reply"))

        submissions = read_statuses(statuses).filter(col("state") == INITIAL)
        events = to_events(submissions, False).union(
            to_events(read_replies(replies), True)
        )
        earliest_events = prefilter_top_n(
            events, ["id", "is_reply"], ["sent"], max(self.quorum, 1)
        )
        groups = reader.key_groups()
        changes = fold_by_key(
            earliest_events,
            ["id"],
            self.step,
            _ALERT_CHANGES_SCHEMA,
            wakes=True,
            groups=groups,
        )

        submitted_at = timestamp_micros("alert.submitted")
        alert = struct(
            "id",
            submitted_at,
            shift_time(submitted_at, self.timeout),
            "alert.n_in_time",
        ).cast(ALERT_SCHEMA)
        value = when(isnotnull("alert"), json_bytes(alert))
        records = build_records(
            changes, topic=lit(self.topic), key=col("id"), value=value
        )
        return reader.start_stateful(records, alerts.append)

    def step(self, state: dict | None, events: list[dict], now_ms: int) -> Step:
        """Track a task's earliest submission and replies in state, and emit its alert if it changes."""
        state = state or {"id": events[0]["id"], "replies": [], "alert": None}
        reply_times = [event["sent"] for event in events if event["is_reply"]]
        state["replies"] = sorted(state["replies"] + reply_times)[: self.quorum]
        for sent_micros in (event["sent"] for event in events if not event["is_reply"]):
            state["submitted"] = min(sent_micros, state.get("submitted", sent_micros))
            state.setdefault("due_ms", now_ms + self.patience // MILLISECOND)
        if "submitted" not in state:
            return Step(state)

        deadline = state["submitted"] + to_micros(self.timeout)
        n_in_time = sum(sent_micros <= deadline for sent_micros in state["replies"])
        alert = None
        if n_in_time < self.quorum:
            if now_ms < state["due_ms"]:
                return Step(state, wake_at_ms=state["due_ms"])
            alert = {"submitted": state["submitted"], "n_in_time": n_in_time}
        changes = (
            [] if alert == state["alert"] else [{"id": state["id"], "alert": alert}]
        )
        return Step(state | {"alert": alert}, changes)


def get_active_alerts(records: DataFrame) -> DataFrame:
    """Return the latest alert for each task in an alert topic, excluding retracted alerts."""
    changes = records.select("msg_key", "msg_value", *LOG_ORDER)
    return parse_valid_json(
        last_per_key(changes, ["msg_key"], LOG_ORDER), ALERT_SCHEMA
    ).select("payload.*")
