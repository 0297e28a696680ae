"""A shared root directory in which jobs resolve their logs, tables and readers by name."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from millrace.schemas import OUTBOX_SCHEMA, Schema
from millrace.sources.files import SharedPath
from millrace.sources.folders import BatchFolder
from millrace.sources.rejects import RejectSink
from millrace.sources.scratch import scratch_path
from millrace.sources.tables import VersionedTable, TableSpec
from millrace.sources.topics import FolderLog
from millrace.streaming.reader import Reader


@dataclass(frozen=True)
class Workspace:
    """Lays out ``topics/``, ``tables/``, ``output/``, ``rejects/`` and ``readers/`` under a root.

    A name that contains a slash is treated as a standalone path outside the workspace.
    """

    root: SharedPath

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Workspace":
        """Return the workspace rooted at the given path."""
        return cls(SharedPath(spark, root))

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the shared checkpoint directory, deleted on application exit."""
        return cls(scratch_path(spark))

    def log(self, name: str, **options) -> FolderLog:
        """Return a log of one or more topics. ``options`` are passed to :class:`FolderLog`."""
        return FolderLog(self.locate("topics", name), **options)

    def table(self, name: str, spec: TableSpec) -> VersionedTable:
        """Return the keyed table with the given name."""
        return VersionedTable(self.locate("tables", name), spec)

    def folder(self, name: str, schema: Schema) -> BatchFolder:
        """Return an append-only folder for output rows."""
        return BatchFolder(self.locate("output", name), schema)

    def rejects(self, name: str, strict: bool = False) -> RejectSink:
        """Return the dead-letter sink for records that a job cannot process."""
        return RejectSink(self.locate("rejects", name), strict)

    def unsendable(self) -> BatchFolder:
        """Return the dead-letter folder for outbox messages without a topic."""
        return BatchFolder(self.locate("rejects", "unsendable"), OUTBOX_SCHEMA)

    def reader(self, reader_id: str, interval: str | None = None) -> Reader:
        """Return the reader that holds a stream's checkpoint."""
        return Reader(self.locate("readers", reader_id), interval)

    def locate(self, subdir: str, name: str) -> SharedPath:
        """Resolve a name to its path."""
        return (
            SharedPath(self.root.spark, name)
            if "/" in name
            else self.root / subdir / name
        )
