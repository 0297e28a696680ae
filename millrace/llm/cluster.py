"""Shared cluster storage: DataFrame checkpoints and direct file access from tasks."""

import re

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from millrace.session import session_settings
from millrace.sources.scratch import scratch_path

_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def checkpoint(rows: DataFrame, **options) -> DataFrame:
    """Write rows to the shared checkpoint directory and read them back, truncating the lineage.

    The upstream shuffle files are no longer needed, so Spark is asked to delete them immediately
    instead of waiting for garbage collection.
    """
    spark = rows.sparkSession
    path = str(scratch_path(spark))
    with session_settings(spark, _SHUFFLE_CLEANUP):
        rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop URI to an Arrow file system and path, for use inside a task."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def open_shared(uri: str) -> pa.NativeFile:
    """Open a shared file for random-access reads inside a task."""
    filesystem, path = locate(uri)
    return filesystem.open_input_file(path)
