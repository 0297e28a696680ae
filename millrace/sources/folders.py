"""An append-only Parquet directory with atomic, idempotent writes."""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from millrace.schemas import Schema, as_struct
from millrace.sources.files import SharedPath

BATCH_NO = "batch_no"
NO_BATCH = -1

# Per-process cache of the latest batch number seen in each directory.
_last_seen_batches: dict[str, int] = {}


class ConcurrentWriteError(RuntimeError):
    """Another writer committed the batch first; no data from this write was committed."""


@dataclass(frozen=True)
class BatchFolder:
    """Parquet files partitioned by batch: ``batch_no=0``, ``batch_no=1`` and so on.

    Each batch is written to a hidden staging directory and committed with an atomic rename.
    A write may carry an idempotency *token* identifying a unit of work, such as a micro-batch.
    A second write with the same token is a no-op, which makes retries safe.
    Committed batches are never modified or deleted, and writes do not scan earlier batches.
    """

    path: SharedPath
    schema: Schema
    partition_by: Sequence[str] = ()

    def append(
        self, df: DataFrame, token: str | None = None, markers: Sequence[str] = ()
    ) -> DataFrame:
        """Append a batch unless the token is already committed, and return the stored rows."""
        projected = df.select(as_struct(self.schema).names)
        batch_no = self.once(
            token, lambda n: self.publish(projected, n, token, markers)
        )
        return self.read_batches([batch_no]).drop(BATCH_NO)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._read([self.path] if self.path.exists() else []).drop(BATCH_NO)

    def read_batches(self, batch_numbers: Iterable[int]) -> DataFrame:
        """Read the given batches, including the ``batch_no`` column."""
        return self._read([self.batch_path(batch_no) for batch_no in batch_numbers])

    def batch_path(self, batch_no: int) -> SharedPath:
        """Return the partition directory for a batch."""
        return self.path / f"{BATCH_NO}={_zero_pad(batch_no)}"

    def newest(self) -> int:
        """Return the latest batch number, or ``NO_BATCH``.

        Batch numbers are consecutive, so this probes forward from the cached number and lists the
        directory only if there is no valid cached batch.
        """
        batch_no = _last_seen_batches.get(self.path.uri, NO_BATCH)
        if batch_no == NO_BATCH or not self.batch_path(batch_no).exists():
            batch_no = int(self.path.last_suffix(f"{BATCH_NO}=") or NO_BATCH)
        else:
            while self.batch_path(batch_no + 1).exists():
                batch_no += 1
        _last_seen_batches[self.path.uri] = batch_no
        return batch_no

    def mark(self, batch_no: int, prefix: str) -> str | None:
        """Return the suffix of the batch's marker that starts with ``prefix``, or None."""
        return self.batch_path(batch_no).last_suffix(f"_{prefix}")

    def once(self, token: str | None, write: Callable[[int], object]) -> int:
        """Return the token's committed batch number, or ``write`` the next batch and return that.

        Several jobs may share a directory: on a conflict, the write retries with a new number.
        """
        while True:
            # Order matters: a concurrent write with the same token is either detected below or
            # conflicts on this batch number.
            next_batch_no = self.newest() + 1
            if (committed_batch_no := self._written_by(token)) is not None:
                return committed_batch_no
            try:
                write(next_batch_no)
                return next_batch_no
            except ConcurrentWriteError:
                if self.newest() < next_batch_no:
                    raise

    def publish(
        self,
        df: DataFrame,
        batch_no: int,
        token: str | None,
        markers: Sequence[str] = (),
    ) -> None:
        """Commit ``df`` under the given batch number, with empty marker files as metadata."""
        staging = self.path / f"_staging-{uuid.uuid4().hex}"
        target = self.batch_path(batch_no)
        token_marker = _write_token_marker(token or staging.name)
        try:
            df.write.parquet(str(staging), partitionBy=list(self.partition_by))
            for marker in (token_marker, *markers):
                (staging / f"_{marker}").touch()
            if token:
                (self._attempts(token) / _zero_pad(batch_no)).touch()
            staging.move_to(target)
        finally:
            staging.remove()
        # If the target already existed, the rename nested the hidden staging directory inside it.
        (target / staging.name).remove()
        if self.mark(batch_no, token_marker) is None:
            raise ConcurrentWriteError(f"{target} was taken by another writer")

    def _written_by(self, token: str | None) -> int | None:
        last_attempt = token and self._attempts(token).last_suffix("")
        succeeded = (
            last_attempt
            and self.mark(int(last_attempt), _write_token_marker(token)) is not None
        )
        return int(last_attempt) if succeeded else None

    def _attempts(self, token: str) -> SharedPath:
        """Return the directory holding one empty file per batch number this token attempted."""
        return self.path / "_attempts" / _write_token_marker(token)

    def _read(self, paths: Sequence[SharedPath]) -> DataFrame:
        spark = self.path.spark
        schema = StructType(
            [*as_struct(self.schema), StructField(BATCH_NO, LongType())]
        )
        if not paths:
            return spark.createDataFrame([], schema).limit(0)
        reader = spark.read.schema(schema).option("basePath", str(self.path))
        return reader.parquet(*map(str, paths))


def _zero_pad(number: int) -> str:
    return f"{number:012d}"


def _write_token_marker(token: str) -> str:
    return "write-" + hashlib.sha256(token.encode()).hexdigest()[:32]
