"""Topic logs: append-only stores of records in the envelope schema."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from millrace.schemas import ENVELOPE_SCHEMA, HEADERS_TYPE, Schema, as_struct
from millrace.sources.files import SharedPath, escape_glob
from millrace.sources.folders import NO_BATCH, BatchFolder

ORIGIN = "origin"
SEQUENCE = "sequence"

_PRESORTED = "presorted"
_FIRST_OFFSET_MARKER = "first-offset-"


def build_records(
    rows: DataFrame,
    *,
    topic: Column,
    value: Column,
    key: Column | None = None,
    headers: Column | None = None,
    ts: Column | None = None,
    partition: Column | None = None,
    sequence: Sequence[str] = (),
    presorted: bool = False,
    origin: Sequence[str | Column] = (),
) -> DataFrame:
    """Convert rows to records ready to append; the log assigns their partitions and offsets.

    Args:
        topic, value, key, headers: The record's content. Strings are encoded as UTF-8.
        ts: The send timestamp. Defaults to the current time.
        partition: The partition that already holds the key. Other producers use their own
            partitioners, and only a record in the same partition supersedes theirs. If null, the
            log assigns one.
        sequence: Columns that order the records within a key. If omitted, order is not preserved
            within an append, and no shuffle is needed.
        presorted: Whether each key's rows are already in that order, within and across Spark
            partitions, which lets a folder log skip the sort.
        origin: Lineage columns for tracing output back to its input. A folder log stores them
            alongside the envelope, hidden from consumers.
    """
    null_col = lit(None)
    columns = [
        topic.alias("topic"),
        (current_timestamp() if ts is None else ts).alias("ts"),
        (null_col if key is None else key).cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
        (null_col if headers is None else headers).cast(HEADERS_TYPE).alias("headers"),
    ]
    if partition is not None:
        columns.append(partition.cast("int").alias("partition_no"))
    if sequence:
        columns.append(
            struct(*sequence).alias(SEQUENCE, metadata={_PRESORTED: presorted})
        )
    if origin:
        columns.append(struct(*origin).alias(ORIGIN))
    return rows.select(columns)


def validate_envelope_schema(schema: StructType) -> None:
    """Raise if any envelope column is missing or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}, "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in ENVELOPE_SCHEMA
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError("not a topic: " + "; ".join(mismatches))


class TopicLog(Protocol):
    """Common interface for folder-backed and broker-backed logs."""

    def read(self) -> DataFrame:
        """Read all records as a batch DataFrame."""

    def stream(self, pattern: str | None = None) -> DataFrame:
        """Stream all records, starting from the earliest offset.

        If ``pattern`` is given, subscribe to all topics whose name fully matches that regular
        expression, including topics created later.
        """

    def append(self, records: DataFrame, token: str | None = None) -> DataFrame | None:
        """Append the output of :func:`build_records`, blocking until all records are stored."""

    def mirror(self, records: DataFrame, token: str | None = None) -> DataFrame | None:
        """Append records from another log, preserving their source order."""


@dataclass(frozen=True)
class FolderLog:
    """One or more topics, stored as Parquet files in the envelope schema.

    Reads any folder or single file with that schema. Writes are atomic and idempotent: a write
    with a previously used token is skipped (see :class:`BatchFolder`). The topic is a column rather
    than a partition directory, because each call creates its own reply topic.

    Attributes:
        partitions: Number of partitions per topic for new records.
        max_batch_bytes: Approximate limit on the stored bytes read per micro-batch.
        follows: Earlier records of the same topics that are stored elsewhere, such as in a
            read-only archive. New offsets start above theirs.
    """

    path: SharedPath
    partitions: int = 8
    max_batch_bytes: int = 256 << 30
    follows: DataFrame | None = None

    def read(self, origin: Schema | None = None) -> DataFrame:
        """Read all records, including the ``origin`` column if its schema is given."""
        spark = self.path.spark
        origin_fields = [StructField(ORIGIN, as_struct(origin))] if origin else []
        reader = spark.read.schema(StructType([*ENVELOPE_SCHEMA, *origin_fields]))
        return reader.parquet(str(self.path), recursiveFileLookup=True)

    def history(self) -> DataFrame:
        """Read all records, including the earlier ones in ``follows``."""
        return (
            self.read()
            if self.follows is None
            else self.follows.unionByName(self.read())
        )

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        """Read the records of the given topics. An empty topic is not an error."""
        self.check()
        return self.read().filter(col("topic").isin(list(topics)))

    def check(self) -> None:
        """Validate the stored files, if any, against the envelope schema."""
        if self._has_files():
            stored_df = self.path.spark.read.parquet(
                str(self.path), recursiveFileLookup=True
            )
            validate_envelope_schema(stored_df.schema)

    def stream(self, pattern: str | None = None) -> DataFrame:
        """Stream all existing and future records, optionally filtered by a topic pattern."""
        location = str(self.path)
        if self.path.is_file():
            # The file stream source rejects a single file's path, but accepts a glob matching it.
            folder, slash, name = escape_glob(location).rpartition("/")
            location = f"{folder}{slash}{{{name}}}"
        reader = self.path.spark.readStream.schema(ENVELOPE_SCHEMA)
        reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        # By default, Spark ignores files much older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        records = reader.parquet(location, recursiveFileLookup=True)
        if pattern:
            return records.filter(col("topic").rlike(rf"(?s)\A(?:{pattern})\z"))
        return records

    def append(self, records: DataFrame, token: str | None = None) -> DataFrame:
        """Append records with offsets above all existing ones, and return the stored records.

        Supports concurrent writers: on a conflict, the later writer reassigns offsets and retries.
        """

        def write_batch(batch_no: int) -> None:
            first_offset = self._first_offset(batch_no)
            markers = [f"{_FIRST_OFFSET_MARKER}{first_offset}"]
            self._folder.publish(
                self._placed(records, first_offset), batch_no, token, markers
            )

        return self._read_back(self._folder.once(token, write_batch), records)

    def mirror(self, records: DataFrame, token: str | None = None) -> DataFrame:
        """Store records with their original partitions and offsets, and return the stored records.

        No shuffle is needed. Positions stay unique as long as the only writer is a single reader
        of a single source log.
        """
        return BatchFolder(self.path, _stored_schema(records)).append(records, token)

    @property
    def _folder(self) -> BatchFolder:
        return BatchFolder(self.path, ENVELOPE_SCHEMA)

    def _has_files(self) -> bool:
        return self.path.is_file() or self.path.last_match("[^_.]*") is not None

    def _placed(self, records: DataFrame, first_offset: int) -> DataFrame:
        """Assign partitions and offsets. Each write task uses its own range, so offsets have gaps.

        This avoids a pass over a whole partition and lets the sort split a hot key across tasks.
        Sorting by topic first also lets readers of one topic skip the other topics' files.
        """
        if SEQUENCE in records.columns and not records.schema[SEQUENCE].metadata.get(
            _PRESORTED
        ):
            records = records.orderBy("topic", "msg_key", SEQUENCE)
        with_offsets_df = records.withColumn(
            "offset_no", monotonically_increasing_id() + first_offset
        )
        partition_key = when(isnull("msg_key"), col("offset_no")).otherwise(
            xxhash64("msg_key")
        )
        partition = pmod(partition_key, lit(self.partitions)).cast("int")
        if "partition_no" in records.columns:
            partition = coalesce("partition_no", partition)
        return with_offsets_df.withColumn("partition_no", partition).select(
            _stored_schema(records).names
        )

    def _first_offset(self, batch_no: int) -> int:
        """Return an offset above all existing ones, using first-offset markers to skip older batches."""
        for prev_batch_no in range(batch_no - 1, NO_BATCH, -1):
            if start_offset := self._folder.mark(prev_batch_no, _FIRST_OFFSET_MARKER):
                recent_df = self._folder.read_batches(range(prev_batch_no, batch_no))
                return max(int(start_offset), _end_offset(recent_df))
        end_offset = _end_offset(self.read()) if self._has_files() else 0
        return (
            end_offset
            if self.follows is None
            else max(end_offset, _end_offset(self.follows))
        )

    def _read_back(self, batch_no: int, records: DataFrame) -> DataFrame:
        reader = self.path.spark.read.schema(_stored_schema(records))
        return reader.parquet(str(self._folder.batch_path(batch_no)))


def _stored_schema(records: DataFrame) -> StructType:
    return StructType(
        [*ENVELOPE_SCHEMA, *(field for field in records.schema if field.name == ORIGIN)]
    )


def _end_offset(records: DataFrame) -> int:
    return records.agg(greatest(F.max("offset_no") + 1, lit(0))).first()[0]
