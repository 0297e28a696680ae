"""A document table with its total size, for splitting into buckets and batches of a known size."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    pmod,
    to_json,
    xxhash64,
)

from millrace.llm.arrays import bounded_slices
from millrace.llm.worker_memory import Step
from millrace.sources.shipping import ship_package

# Session config: bytes of text that a Python worker holds at once. The worker needs about 30 times
# that much memory. Larger buckets produce fewer, larger shuffle rows.
BUCKET_BYTES_SETTING = "spark.millrace.llm.bucketBytes"
_BUCKET_BYTES = 6 << 20
# Per-document overhead added to the text size, so that a bucket of empty texts is also bounded.
_DOCUMENT_BYTES = 32
# Row-level operations run in batches sized to fit in the CPU cache.
_BATCH_BYTES = 1 << 19
BATCH_ROWS = 1 << 10


def valid_text(text: Column | str = "text") -> Column:
    """Sanitize text for the operators: replace invalid UTF-8 and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Corpus:
    """Documents deduplicated by id, and their total size in bytes."""

    documents: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Measure a table and deduplicate it by id. Text is shuffled only if duplicates exist."""
        docs = docs.filter(col("doc_id").isNotNull())
        size = coalesce(octet_length("text"), lit(0)).cast("long") + _DOCUMENT_BYTES
        id_stats = docs.groupBy("doc_id").agg(
            count("*").alias("rows"), F.max(size).alias("size")
        )
        max_rows_per_id, n_bytes = id_stats.agg(F.max("rows"), F.sum("size")).first()
        if (max_rows_per_id or 0) > 1:
            packed_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
            max_row = max_by("row", F.struct("text", to_json("row"))).alias("row")
            docs = packed_df.groupBy("doc_id").agg(max_row).select("row.*")
        return cls(docs, n_bytes or 0)

    @property
    def texts(self) -> DataFrame:
        """The ``doc_id`` and ``text`` columns, both non-null."""
        return self.documents.select(
            col("doc_id").cast("long"), valid_text().alias("text")
        )

    @property
    def bucket_bytes(self) -> int:
        """The bucket size configured for the session."""
        return int(
            self.documents.sparkSession.conf.get(
                BUCKET_BYTES_SETTING, str(_BUCKET_BYTES)
            )
        )

    def n_buckets(self, relative_size: float = 1.0) -> int:
        """Return a bucket count that keeps buckets near the target size and uses all cores."""
        spark = self.documents.sparkSession
        target_bytes = relative_size * self.bucket_bytes
        parallelism = min(
            spark.sparkContext.defaultParallelism, 1 + self.n_bytes // _BATCH_BYTES
        )
        return max(math.ceil(self.n_bytes / target_bytes), parallelism)

    def buckets(self, n_buckets: int) -> GroupedData:
        """Bucket texts by a hash of their id, so duplicates and large sources do not cause skew."""
        ship_package(self.documents.sparkSession)
        bucket = pmod(xxhash64("doc_id"), lit(n_buckets)).cast("int")
        return self.texts.withColumn("bucket", bucket).groupBy("bucket")


def text_slices(texts: pa.Array, max_bytes: int = _BATCH_BYTES) -> Iterator[slice]:
    """Batch whole texts by size, allowing ``BATCH_ROWS`` rows per ``_BATCH_BYTES`` of the limit."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return bounded_slices(
        sizes, max_bytes, BATCH_ROWS * math.ceil(max_bytes / _BATCH_BYTES)
    )


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split Spark's record batches so that each holds a bounded amount of ``text``."""
    for batch in batches:
        yield from (batch[rows] for rows in text_slices(batch["text"], max_bytes))


def bucket_batches(bucket: pa.Table) -> Iterator[pa.Table]:
    """Split a bucket into batches to keep per-word arrays small."""
    return (bucket[rows] for rows in text_slices(bucket["text"]))


def apply_text_udf(
    docs: DataFrame,
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = _BATCH_BYTES,
) -> Column:
    """Return a column that applies ``batch_fn`` to the ``text`` of ``docs`` as an Arrow UDF."""
    ship_package(docs.sparkSession)
    step = Step()

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        step.begin()
        return pa.concat_arrays(
            [batch_fn(texts[rows]) for rows in text_slices(texts, max_bytes)]
        )

    # Mark as nondeterministic, or the optimizer may copy the UDF into a filter and run it twice.
    return arrow_udf(apply_in_batches, return_type).asNondeterministic()(valid_text())


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    df = docs.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
