"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

Results survive executor loss. Each application uses its own uniquely named subdirectory, which is
deleted when the application exits.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.files import SharedPath

_application_folders: dict[str, str] = {}
_scoped_paths: ContextVar[list[SharedPath] | None] = ContextVar(
    "scoped_paths", default=None
)


def scratch_path(spark: SparkSession, lasting: bool = False) -> SharedPath:
    """Return a unique path. If ``lasting``, it outlives the current :func:`scratch_scope`."""
    path = _application_folder(spark) / uuid.uuid4().hex
    if (scope := _scoped_paths.get()) is not None and not lasting:
        scope.append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once."""
    spark = rows.sparkSession
    path = str(scratch_path(spark))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch paths on exit, so long-running streams do not accumulate them."""
    paths: list[SharedPath] = []
    reset_token = _scoped_paths.set(paths)
    try:
        yield
    finally:
        _scoped_paths.reset(reset_token)
        for path in paths:
            path.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across multiple writes, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where any local directory is shared storage."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _application_folder(spark: SparkSession) -> SharedPath:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = SharedPath(spark, _shared_root(spark)) / f"millrace-{uuid.uuid4().hex}"
        folder.make_folder()
        folder.remove_on_exit()
        _application_folders[app_id] = str(folder)
    return SharedPath(spark, _application_folders[app_id])


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()
