"""Utilities for tuning parallelism and detecting skewed keys."""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from millrace.sources.scratch import cached

Sampler = Callable[[float], DataFrame]

# Session config for the minimum row count at which a key is worth splitting. The default scales
# with the number of tasks, which keeps the sampling fraction low for large jobs.
MIN_HOT_ROWS_SETTING = "spark.millrace.skew.minHotRows"
_MIN_HOT_ROWS = 20_000
_MIN_HOT_ROWS_PER_TASK = 100

# Use the lowest sampling fraction that still yields this many rows for the smallest hot key.
_MIN_SAMPLES_PER_HOT_KEY = 100
_MAX_SAMPLE_ROWS = 1_000_000
# Splits are hash-partitioned, so several small splits per task balance better than one large one.
_SPLITS_PER_TASK = 16


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring the initial AQE count if set."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, before expensive per-row work.

    Larger inputs already have enough partitions and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def plan_hot_key_splits(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    sampler: Sampler | None = None,
    row_weight: int = 1,
) -> pa.Table:
    """Compute split boundaries for keys that exceed half the average row count per task.

    Returns one row per split in ascending order, with its ``_key_hash`` and starting ``order_by``
    values, or an empty table if there are no hot keys. Boundaries come from a sample whose size
    depends only on the number of tasks. They affect partitioning, never results.

    ``sampler`` can provide a cheaper way to sample a fraction of the rows than computing all of
    ``df``. ``row_weight`` is the relative cost of a row: the minimum row count for a hot key is
    divided by it, so keys with expensive rows are split sooner.
    """
    spark = df.sparkSession
    n_tasks = get_shuffle_parallelism(spark)
    default_min_rows = max(_MIN_HOT_ROWS, _MIN_HOT_ROWS_PER_TASK * n_tasks)
    min_rows = (
        int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(default_min_rows))) / row_weight
    )
    fraction = min(1.0, _MIN_SAMPLES_PER_HOT_KEY / min_rows)
    sampled_df = (
        sampler(fraction)
        if sampler
        else df.select(*keys, *order_by).sample(fraction, seed=0)
    )
    with cached(
        sampled_df.select(xxhash64(*keys).alias("_key_hash"), *order_by)
    ) as hashed_df:
        n_sampled = hashed_df.count()
        if n_sampled < min_rows * fraction:
            return pa.table({})
        subsample_fraction = min(
            1.0,
            min(2 * _MIN_SAMPLES_PER_HOT_KEY * n_tasks, _MAX_SAMPLE_ROWS) / n_sampled,
        )
        sample = hashed_df.sample(subsample_fraction, seed=1).toArrow()

    samples_per_task = sample.num_rows / n_tasks
    key_counts = sample.group_by("_key_hash").aggregate([([], "count_all")])
    hot_keys = key_counts.filter(
        pc.field("count_all")
        >= max(samples_per_task / 2, min_rows * fraction * subsample_fraction)
    )
    hot_rows = sample.filter(
        pc.field("_key_hash").isin(hot_keys["_key_hash"].combine_chunks())
    )
    sort_keys = [(name, "ascending") for name in sample.column_names]
    sorted_rows = hot_rows.sort_by(sort_keys, null_placement="at_start")
    return sorted_rows[:: max(1, int(samples_per_task / _SPLITS_PER_TASK))]
