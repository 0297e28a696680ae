"""Run streaming queries under a reader id, with exactly-once output across restarts."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.skew import get_shuffle_parallelism
from millrace.schemas import Schema
from millrace.session import session_settings
from millrace.sources.files import SharedPath
from millrace.sources.folders import BatchFolder
from millrace.sources.scratch import cached, scratch_scope

BatchWriter = Callable[[DataFrame, str], object]

# State in these jobs never expires, so keep it on disk rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# With state timers, Spark would otherwise run empty micro-batches forever instead of terminating.
_BOUNDED_STREAM_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
_query_start_lock = threading.Lock()

# The Python worker buffers one key group's new events at a time, a small fraction of a task's input.
_KEY_GROUPS_PER_TASK = 256
_KEY_GROUPS_MARKER = "key-groups-"


@dataclass(frozen=True)
class Reader:
    """A consumer's checkpoint and private state. Reuse a path to resume, or use a new one to replay.

    Attributes:
        interval: The processing-time trigger interval, such as ``"1 second"``. If omitted, the
            query processes all available data and stops.
    """

    path: SharedPath
    interval: str | None = None

    def start(
        self, stream: DataFrame, writer: BatchWriter, mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``writer(batch_df, token)`` for each micro-batch.

        Progress is committed only after ``writer`` returns. A retried micro-batch has the same
        rows and the same token, so writes that use the token are idempotent.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query id is stored in the checkpoint, so a new checkpoint produces new tokens.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with scratch_scope():
                writer(batch_df, f"{self.path.name}/{query_id}/{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _stream_settings(stream.sparkSession, ends=not self.interval):
            return (
                stream.writeStream.outputMode(mode)
                .foreachBatch(write_batch)
                .option("checkpointLocation", str(self._checkpoint))
                .trigger(**trigger)
                .start()
            )

    def start_stateful(
        self, stream: DataFrame, writer: BatchWriter, mode: str = "update"
    ) -> StreamingQuery:
        """Like :meth:`start`, for a stateful stream whose ``writer`` may skip retried batches.

        State is updated only when the batch is evaluated, so the first batch after a restart is
        materialized even if its output has already been written.
        """
        may_be_retry = self._checkpoint.exists()

        def write_batch(batch_df: DataFrame, token: str) -> None:
            nonlocal may_be_retry
            if not may_be_retry:
                writer(batch_df, token)
                return
            may_be_retry = False
            with cached(batch_df) as cached_df:
                cached_df.count()
                writer(cached_df, token)

        return self.start(stream, write_batch, mode)

    def key_groups(self) -> int:
        """Return the number of key groups for this reader's state.

        Like Spark's state partition count, it is derived from the shuffle partitions on the first
        run and then fixed, because a key's state is looked up through its group.
        """
        if stored_count := self.path.last_suffix(_KEY_GROUPS_MARKER):
            return int(stored_count)
        count = _KEY_GROUPS_PER_TASK * get_shuffle_parallelism(self.path.spark)
        (self.path / f"{_KEY_GROUPS_MARKER}{count}").touch()
        return count

    def folder(self, name: str, schema: Schema) -> BatchFolder:
        """Return an append-only folder stored alongside this reader's checkpoint."""
        return BatchFolder(self.path / name, schema)

    @property
    def _checkpoint(self) -> SharedPath:
        return self.path / "checkpoint"


@contextmanager
def _stream_settings(spark: SparkSession, ends: bool) -> Iterator[None]:
    """Override the session config during query startup, which is when Spark copies it."""
    with _query_start_lock:
        settings = {
            name: spark.conf.get(name, value) for name, value in _STATE_DEFAULTS.items()
        }
        with session_settings(
            spark, settings | (_BOUNDED_STREAM_SETTINGS if ends else {})
        ):
            yield
