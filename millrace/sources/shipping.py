"""Distribute this package to the executors."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from millrace.sources.scratch import scratch_path

_shipped_applications: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip and ship this package so that Python workers can import it without installing it."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_applications:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    # A package imported from an archive was already submitted with the application.
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.write(source, source.relative_to(package_dir.parent))
        target = scratch_path(spark, lasting=True) / f"{package_dir.name}-code.zip"
        target.write_bytes(buffer.getvalue())
        sc.addPyFile(target.qualified())
    _shipped_applications.add(sc.applicationId)
