"""Custom per-key state in Spark's state store, with map-side reduction of the input stream.

Spark's built-in aggregations partially aggregate hot keys within each task before the shuffle.
Custom stateful operators don't, so :func:`prefilter_top_n` and :func:`count_per_batch` reduce the
input upstream.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import from_json, lit, pmod, struct, to_json, xxhash64
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from millrace.operators.projection import evaluate_once
from millrace.operators.skew import get_shuffle_parallelism
from millrace.sources.shipping import ship_package

# Maximum number of Arrow batches a task reduces at once.
_MAX_BATCHES_PER_CHUNK = 64


@dataclass(frozen=True)
class Step:
    """The result of a state update: the key's new state, its output rows, and an optional timer."""

    state: object
    emitted: Sequence[dict] = ()
    wake_at_ms: int | None = None


def fold_by_key(
    events: DataFrame,
    keys: Sequence[str],
    step_fn: Callable[[object, list[dict], int], Step],
    schema: str,
    wakes: bool = False,
    groups: int | None = None,
) -> DataFrame:
    """Apply ``step_fn(state, events, now_ms)`` per key and micro-batch, and return the emitted rows.

    States, events and emitted rows are plain JSON values, and a key's initial state is None.
    ``now_ms`` is the micro-batch's processing time, which is stable across retries. There is no
    watermark, so late events are never dropped. Setting a timer requires ``wakes``.

    Spark's per-key Python call overhead far exceeds the cost of a small update. For many keys with
    few events each, pass the reader's :meth:`~millrace.streaming.reader.Reader.key_groups` as
    ``groups`` to process a whole key group per call. ``now_ms`` is then set only with ``wakes``.
    """
    ship_package(events.sparkSession)
    if groups is None:
        emitted_df = _fold_per_key(events, keys, step_fn, wakes)
    else:
        emitted_df = _fold_by_key_group(events, keys, step_fn, wakes, groups)
    return evaluate_once(emitted_df, parsed=from_json("row", schema)).select("parsed.*")


def prefilter_top_n(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    descending: bool = False,
) -> DataFrame:
    """Drop rows that cannot be in the top ``n`` for their key, without a shuffle."""
    sort_keys = [
        (name, "descending" if descending else "ascending")
        for name in ("_key", *order_by)
    ]

    def keep_top_n(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _MAX_BATCHES_PER_CHUNK):
            rows = pa.concat_batches(chunk).sort_by(sort_keys)
            key_ids = rows["_key"].dictionary_encode().indices.to_numpy()
            mask = np.ones(len(rows), bool)
            mask[n:] = key_ids[n:] != key_ids[:-n]
            yield rows.filter(mask).drop_columns("_key")

    return events.withColumn("_key", _as_json(*keys)).mapInArrow(
        keep_top_n, events.schema
    )


def count_per_batch(df: DataFrame, key: str) -> DataFrame:
    """Return the ``count`` of each distinct value of a string column within each micro-batch."""

    def sum_counts(batches: Sequence[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(batches).group_by(key, use_threads=False)
        return (
            grouped.aggregate([("count", "sum")])
            .rename_columns([key, "count"])
            .to_batches()
        )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _MAX_BATCHES_PER_CHUNK):
            counts = pa.Table.from_batches(chunk)[key].value_counts()
            yield pa.record_batch(counts.flatten(), [key, "count"])

    def merge_partial_counts(
        _: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = []
        for chunk in batched(batches, _MAX_BATCHES_PER_CHUNK):
            totals = sum_counts(
                [*totals, *(batch.select([key, "count"]) for batch in chunk)]
            )
        yield from totals

    schema = f"{key} string, count long"
    bucket = pmod(xxhash64(key), lit(8 * get_shuffle_parallelism(df.sparkSession)))
    partial_df = (
        df.select(key)
        .mapInArrow(compute_partial_counts, schema)
        .withColumn("_bucket", bucket)
    )
    return partial_df.groupBy("_bucket").applyInArrow(merge_partial_counts, schema)


def _fold_per_key(
    events: DataFrame, keys: Sequence[str], step_fn: Callable, wakes: bool
) -> DataFrame:
    def update_state(
        _, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        now_ms = state.getCurrentProcessingTimeMs()
        new_events = (
            []
            if state.hasTimedOut
            else [json.loads(e) for pdf in pdfs for e in pdf["event"]]
        )
        result = step_fn(
            json.loads(state.get[0]) if state.exists else None, new_events, now_ms
        )
        state.update((json.dumps(result.state),))
        if result.wake_at_ms is not None:
            state.setTimeoutDuration(max(1, result.wake_at_ms - now_ms))
        if result.emitted:
            yield pd.DataFrame({"row": [json.dumps(row) for row in result.emitted]})

    grouped = events.select(
        _as_json(*keys).alias("key"), _as_json("*").alias("event")
    ).groupBy("key")
    timeout_conf = (
        GroupStateTimeout.ProcessingTimeTimeout
        if wakes
        else GroupStateTimeout.NoTimeout
    )
    return grouped.applyInPandasWithState(
        update_state, "row string", "json string", "update", timeout_conf
    )


def _fold_by_key_group(
    events: DataFrame, keys: Sequence[str], step_fn: Callable, wakes: bool, groups: int
) -> DataFrame:
    """Apply ``step_fn`` to each key, using one map state per key group.

    Each map entry is a separate state store row, so only the keys being updated are accessed.
    """
    # Spark first initializes the processor in a process without the shipped package. The class is
    # therefore local, so it is pickled by value, and step_fn is unpickled only where it runs.
    pickled_step_fn = cloudpickle.dumps(step_fn)

    class KeyGroupProcessor(StatefulProcessor):
        @cached_property
        def step(self) -> Callable:
            return cloudpickle.loads(pickled_step_fn)

        def init(self, handle) -> None:
            self.handle = handle
            self.states = handle.getMapState(
                "states", "key string", "json string, wake_at long"
            )
            self.waiting = handle.getMapState("waiting", "key string", "wake_at long")

        def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
            events_by_key = defaultdict(list)
            for event in (json.loads(row.event) for row in rows):
                events_by_key[json.dumps([event[name] for name in keys])].append(event)
            return self.advance(
                events_by_key, timerValues.getCurrentProcessingTimeInMs()
            )

        def handleExpiredTimer(
            self, key, timerValues, expiredTimerInfo
        ) -> Iterator[Row]:
            now_ms = timerValues.getCurrentProcessingTimeInMs()
            expired = {
                state_key: []
                for (state_key,), (timer_ms,) in self.waiting.iterator()
                if timer_ms <= now_ms
            }
            return self.advance(expired, now_ms)

        def advance(
            self, events_by_key: dict[str, list[dict]], now_ms: int
        ) -> Iterator[Row]:
            has_states, timers = self.states.exists(), set()
            for key, key_events in events_by_key.items():
                stored = self.states.getValue((key,)) if has_states else None
                state_json, prev_timer_ms = stored or ("null", None)
                result = self.step(json.loads(state_json), key_events, now_ms)
                timer_ms = (
                    None
                    if result.wake_at_ms is None
                    else max(result.wake_at_ms, now_ms + 1)
                )
                self.states.updateValue((key,), (json.dumps(result.state), timer_ms))
                if timer_ms is None and prev_timer_ms is not None:
                    self.waiting.removeKey((key,))
                elif timer_ms != prev_timer_ms:
                    self.waiting.updateValue((key,), (timer_ms,))
                    timers.add(timer_ms)
                yield from (Row(row=json.dumps(row)) for row in result.emitted)
            for timer_ms in timers:
                self.handle.registerTimer(timer_ms)

    # Cast the group id to a string because Spark reserves more memory to sort by a numeric column.
    group_id = pmod(xxhash64(*keys), lit(groups)).cast("string").alias("group")
    grouped = events.select(group_id, _as_json("*").alias("event")).groupBy("group")
    time_mode = "ProcessingTime" if wakes else "None"
    return grouped.transformWithState(
        KeyGroupProcessor(), "row string", "Update", time_mode
    )


def _as_json(*columns: str) -> Column:
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
