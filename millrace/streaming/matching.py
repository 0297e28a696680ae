"""Stateful matching of a call stream with a reply stream."""

from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.text import utf8
from millrace.functions.times import (
    MILLISECOND,
    MINUTE,
    floor_time,
    to_micros,
    shift_time,
)
from millrace.operators.calls import ROUTE, calls, routed_replies
from millrace.operators.keyed import last_per_key
from millrace.schemas import POSITION_COLUMNS
from millrace.sources.folders import BatchFolder
from millrace.streaming.keyed_state import Step, fold_by_key
from millrace.streaming.reader import Reader

_BASE_OUTCOME_SCHEMA = (
    "topic string, partition_no int, offset_no bigint, correlation_id string, "
    "outcome string, reply_text string"
)
# A call's first outcome has revision 0, and each correction increments it.
OUTCOMES_SCHEMA = f"{_BASE_OUTCOME_SCHEMA}, replied_at timestamp, revision int"
ANSWERED = "answered"
TIMED_OUT = "timed_out"

# Replies near a period boundary are replicated to the adjacent one; longer periods make that rarer.
_WINDOWS_PER_PERIOD = 8


@dataclass(frozen=True)
class CallMatcher:
    """Matches each call to its earliest reply within +/- ``window``, or emits a timeout.

    A stream-stream join would drop records behind the watermark, and would pair every call on a
    reused route with every reply on it. Instead, state is keyed by route and event-time period,
    which splits a reused route across many keys. A match is emitted as soon as both sides arrive,
    and any record that changes an outcome emits a correction, however late it is.

    Most routes have a single call, and a state store key costs far more than the matching itself,
    so the routes in a period are sharded over a few keys.

    Attributes:
        patience: Processing time to wait after a call arrives before emitting its timeout. It
            should cover the window plus the reply stream's lag. Use zero if the input is already
            complete.
        spread: Number of salt buckets for the calls of one route and period. Replies are replicated
            to every bucket. Increase it for bursty hot routes. Must not change for a given reader.
        shards: Number of state keys for the routes of one period. Each update rewrites a key's
            entire state, so increase it if a period holds millions of calls. Must not change for a
            given reader.
    """

    window: timedelta = MINUTE
    patience: timedelta = 2 * MINUTE
    spread: int = 1
    shards: int = 16

    def start(
        self,
        requests: DataFrame,
        replies: DataFrame,
        output: BatchFolder,
        reader: Reader,
    ) -> StreamingQuery:
        """Start matching the two streams, writing :data:`OUTCOMES_SCHEMA` rows to ``output``."""
        calls_df = calls(requests).withColumns(
            {
                "is_call": lit(True),
                "period": self._period(col("ts")),
                "salt": pmod(F.hash(*POSITION_COLUMNS), lit(self.spread)),
                "reply_text": lit(None).cast("string"),
            }
        )
        candidate_periods = [
            self._period(shift_time("ts", sign * self.window)) for sign in (-1, 1)
        ]
        replies_df = (
            routed_replies(replies)
            .withColumns({"is_call": lit(False), "reply_text": utf8("msg_value")})
            .withColumn("topic", col("return_topic"))
            .withColumn("period", explode(array_distinct(array(candidate_periods))))
            .withColumn("salt", explode(sequence(lit(0), lit(self.spread - 1))))
        )
        shard = pmod(xxhash64(*ROUTE), lit(self.shards)).alias("shard")
        sent_us = unix_micros("ts").alias("sent")
        columns = [
            shard,
            "period",
            "salt",
            *ROUTE,
            *POSITION_COLUMNS,
            "is_call",
            "reply_text",
            sent_us,
        ]
        events = calls_df.select(columns).union(replies_df.select(columns))
        schema = f"{_BASE_OUTCOME_SCHEMA}, replied long, revision int"
        keys = ["shard", "period", "salt"]
        changes_df = fold_by_key(events, keys, self.step_routes, schema, wakes=True)
        outcomes_df = changes_df.withColumn("replied_at", timestamp_micros("replied"))
        return reader.start_stateful(outcomes_df, output.append)

    def step_routes(self, routes: list | None, events: list[dict], now_ms: int) -> Step:
        """Run :meth:`step` for each of a key's routes that has new events or an expired timer."""
        states = {
            tuple(route): (state, timer_ms) for *route, state, timer_ms in routes or ()
        }
        expired = (
            route
            for route, (_, timer_ms) in states.items()
            if timer_ms is not None and timer_ms <= now_ms
        )
        events_by_route = defaultdict(list, {route: [] for route in expired})
        emitted = []
        for event in events:
            events_by_route[event["correlation_id"], event["return_topic"]].append(
                event
            )
        for route, route_events in events_by_route.items():
            result = self.step(
                states[route][0] if route in states else None, route_events, now_ms
            )
            states[route] = result.state, result.wake_at_ms
            emitted += result.emitted
        next_timer_ms = min(
            (timer_ms for _, timer_ms in states.values() if timer_ms is not None),
            default=None,
        )
        return Step(
            [[*route, *state] for route, state in states.items()],
            emitted,
            next_timer_ms,
        )

    def step(self, state: dict | None, events: list[dict], now_ms: int) -> Step:
        """Buffer a route's calls and replies in state, and emit new or changed outcomes."""
        state = state or {
            "correlation_id": events[0]["correlation_id"],
            "calls": [],
            "replies": [],
        }
        for event in events:
            if event["is_call"]:
                pending = {
                    "due_ms": now_ms + self.patience // MILLISECOND,
                    "revision": -1,
                }
                state["calls"].append(
                    {name: event[name] for name in (*POSITION_COLUMNS, "sent")}
                    | pending
                )
            else:
                fields = ("sent", "partition_no", "offset_no", "reply_text")
                state["replies"].append([event[name] for name in fields])
        state["replies"].sort(key=lambda reply: reply[:3])

        emitted, deadlines = [], []
        for call in state["calls"]:
            matched_reply = self._winner(call["sent"], state["replies"])
            if not matched_reply and now_ms < call["due_ms"]:
                deadlines.append(call["due_ms"])
            elif matched_reply[:3] != call.get("winner"):
                call.update(winner=matched_reply[:3], revision=call["revision"] + 1)
                outcome = {
                    "correlation_id": state["correlation_id"],
                    "outcome": TIMED_OUT,
                }
                if matched_reply:
                    outcome.update(
                        outcome=ANSWERED,
                        replied=matched_reply[0],
                        reply_text=matched_reply[3],
                    )
                emitted.append(call | outcome)
        return Step(state, emitted, min(deadlines, default=None))

    def _winner(self, sent_us: int, replies: list[list]) -> list:
        """Return the earliest reply within the window, or an empty list if there is none."""
        window_us = to_micros(self.window)
        idx = bisect_left(replies, sent_us - window_us, key=lambda reply: reply[0])
        return (
            replies[idx]
            if idx < len(replies) and replies[idx][0] <= sent_us + window_us
            else []
        )

    def _period(self, ts: Column) -> Column:
        return unix_micros(
            floor_time(ts, max(_WINDOWS_PER_PERIOD * self.window, MILLISECOND))
        )


def get_latest_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Return the latest outcome for each call."""
    return last_per_key(outcomes_df, POSITION_COLUMNS, ["revision"]).drop("revision")
