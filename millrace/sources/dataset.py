"""A directory of exported tables, each a Parquet file or directory named ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.schemas import (
    COMMITS_SCHEMA,
    OUTBOX_SCHEMA,
    ROSTER_SCHEMA,
    TASK_ORDERS_SCHEMA,
    WORD_LOOKUPS_SCHEMA,
)
from millrace.sources.files import SharedPath
from millrace.sources.topics import FolderLog

_TABLE_SCHEMAS = {
    "documents": "text string",
    "outbox_messages": OUTBOX_SCHEMA,
    "reader_commits": COMMITS_SCHEMA,
    "task_orders": TASK_ORDERS_SCHEMA,
    "word_lookups": WORD_LOOKUPS_SCHEMA,
    "worker_roster": ROSTER_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in a directory using explicit schemas."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read an application table."""
        return self.spark.read.schema(_TABLE_SCHEMAS[name]).parquet(
            str(self._path(name))
        )

    def log(self, name: str) -> FolderLog:
        """Open a table of topic records as a log."""
        return FolderLog(self._path(name))

    def records(self, name: str) -> DataFrame:
        """Read a table of topic records as a batch DataFrame."""
        return self.log(name).read()

    def stream(self, name: str) -> DataFrame:
        """Read a table of topic records as a streaming DataFrame."""
        return self.log(name).stream()

    def _path(self, name: str) -> SharedPath:
        return SharedPath(self.spark, str(self.folder)) / f"{name}.parquet"
