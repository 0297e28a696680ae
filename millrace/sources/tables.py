"""Keyed tables that support queries while jobs write to them."""

from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame

from millrace.operators.keyed import last_per_key
from millrace.schemas import Schema, as_struct
from millrace.sources.files import SharedPath
from millrace.sources.folders import (
    BATCH_NO,
    NO_BATCH,
    BatchFolder,
    ConcurrentWriteError,
)

_FULL_SNAPSHOT_MARKER = "full"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key, and deduplication order.

    Attributes:
        newest_by: Ordering columns for deduplication. The row with the highest values is kept for
            each key. If empty, the last write wins.
        is_sorted: Whether files are sorted by key, so that a point lookup reads a single page per
            file. Worth enabling for tables that are queried interactively.
    """

    schema: Schema
    keys: tuple[str, ...]
    newest_by: tuple[str, ...] = ()
    is_sorted: bool = False


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table stored as a full snapshot plus subsequent upserts.

    Every write creates a new version, and a DataFrame stays pinned to the version it was read at.
    An upsert writes only its own rows. After ``fold_after`` upserts, the table is compacted into a
    new snapshot, which limits the number of batches a reader has to merge.
    """

    path: SharedPath
    spec: TableSpec
    fold_after: int = 32

    def replace(self, rows: DataFrame, token: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` (one per key) and return the stored rows."""
        return self._folder.append(self._arranged(rows), token, [_FULL_SNAPSHOT_MARKER])

    def upsert(self, rows: DataFrame, token: str | None = None) -> DataFrame:
        """Upsert ``rows`` (one per key) and return the stored rows.

        A repeated token returns the rows stored by the original write, so a retried micro-batch
        can resume from them even though the table has already changed.
        """
        stored_df = self._folder.append(self._arranged(rows), token)
        batches = self._batches()
        if len(batches) > self.fold_after:
            # The snapshot must directly follow its source batches, or it would hide a concurrent upsert.
            snapshot_df = self._arranged(self.read(batches[-1]))
            with suppress(ConcurrentWriteError):
                self._folder.publish(
                    snapshot_df, batches.stop, None, [_FULL_SNAPSHOT_MARKER]
                )
        return stored_df

    def exists(self) -> bool:
        """Return whether the table has at least one version."""
        return self.version() != NO_BATCH

    def require(self) -> None:
        """Raise if the table does not exist; a mistyped name would otherwise read as empty."""
        if not self.exists():
            raise ValueError(f"there is no table at {self.path}")

    def version(self) -> int:
        """Return the current version, which increases per write and is negative before the first."""
        return self._folder.newest()

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version (default: latest). Filters on the key are pushed down to the scan."""
        batches = self._batches(version)
        df = self._folder.read_batches(batches)
        if len(batches) > 1:
            df = last_per_key(df, self.spec.keys, (*self.spec.newest_by, BATCH_NO))
        return df.select(as_struct(self.spec.schema).names)

    @property
    def _folder(self) -> BatchFolder:
        return BatchFolder(self.path, self.spec.schema)

    def _batches(self, version: int | None = None) -> range:
        """Return a version's batch numbers: its latest full snapshot and the upserts after it."""
        last_batch_no = self.version() if version is None else version
        for batch_no in range(last_batch_no, NO_BATCH, -1):
            if self._folder.mark(batch_no, _FULL_SNAPSHOT_MARKER) is not None:
                return range(batch_no, last_batch_no + 1)
        return range(last_batch_no + 1)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return (
            rows.sortWithinPartitions(*self.spec.keys) if self.spec.is_sorted else rows
        )
