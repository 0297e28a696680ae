"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import calls, counts, tasks, topics, words

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return this package's public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (words, counts, topics, tasks, calls)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
