"""Skew-tolerant running aggregates per key.

``Window.partitionBy(key)`` sorts all rows of a key in a single task, which stalls when one word or
task id makes up a third of a topic. When sampling detects hot keys, their rows are range-partitioned
into roughly equal *slices*, one per task. Each slice evaluates the window locally and merges in the
aggregate of its key's earlier slices. With or without hot keys, the rows are shuffled once.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from millrace.operators.projection import evaluate_once
from millrace.operators.skew import (
    Sampler,
    plan_hot_key_splits,
    get_shuffle_parallelism,
)

Frame = tuple[int, int]

THROUGH_CURRENT_ROW: Frame = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_ROWS: Frame = (Window.unboundedPreceding, -1)
ENTIRE_PARTITION: Frame = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Running:
    """An aggregate over a per-key window frame, with a function to merge partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    frame: Frame

    @classmethod
    def sum(cls, value: Column | str, frame: Frame = THROUGH_CURRENT_ROW) -> "Running":
        """Create a running sum of non-null values, which is null if there are none."""
        return cls(value, F.sum, lambda a, b: coalesce(a + b, a, b), frame)

    @classmethod
    def min(cls, value: Column | str, frame: Frame = THROUGH_CURRENT_ROW) -> "Running":
        """Create a running minimum. Pass a struct to select a whole row."""
        return cls(value, F.min, least, frame)

    @classmethod
    def max(cls, value: Column | str, frame: Frame = THROUGH_CURRENT_ROW) -> "Running":
        """Create a running maximum. Pass a struct to select a whole row."""
        return cls(value, F.max, greatest, frame)

    @classmethod
    def count(cls) -> "Running":
        """Create a running row count per key, starting at 1. Unlike ``row_number``, it is 64-bit."""
        return cls.sum(lit(1))


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sampler: Sampler | None = None,
    **columns: Running,
) -> DataFrame:
    """Add running aggregates. ``order`` is ascending and must be unique within each key.

    The input is read up to three times, so materialize it first if it is expensive to compute.
    ``sampler`` is passed to :func:`~millrace.operators.skew.plan_hot_key_splits`.
    """
    splits = plan_hot_key_splits(rows, keys, order, sampler)
    if not splits.num_rows:
        return _with_window_aggregates(rows.repartition(*keys), keys, order, columns)

    n_partitions = get_shuffle_parallelism(rows.sparkSession)
    boundaries = splits[:: math.ceil(splits.num_rows / n_partitions)]
    key_hash = xxhash64(*keys).alias("_key_hash")
    is_hot = key_hash.isin(splits["_key_hash"].unique().to_pylist())
    sort_key = when(is_hot, struct(key_hash, *order))

    partition_id = pmod(coalesce("_slice", F.hash(*keys)), lit(n_partitions))
    partitioned = (
        _assign_slices(rows, sort_key, boundaries)
        .withColumn("_task", partition_id)
        .repartitionById(n_partitions, "_task")
    )
    windowed = _with_window_aggregates(
        partitioned, [*keys, "_slice", "_task"], order, columns
    )
    carry_over = broadcast(
        _compute_carry_over(
            _assign_slices(rows.filter(is_hot), sort_key, boundaries), keys, columns
        )
    )
    joined = windowed.withColumn("_key", struct(*keys)).join(
        carry_over, ["_slice", "_key"], "left"
    )
    output_columns = []
    for name, column in columns.items():
        combine = coalesce if column.frame == ENTIRE_PARTITION else column.combine
        output_columns.append(combine(col(f"_carried_{name}"), col(name)).alias(name))
    return joined.select(*rows.columns, *output_columns)


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the previous value of ``column`` per key, like ``lag``. It is null for the first row."""
    latest = Running.max(struct(*order, col(column).alias("_value")), PRECEDING_ROWS)
    return with_running_aggregates(rows, keys, order, **{name: latest}).withColumn(
        name, col(f"{name}._value")
    )


def aggregate_as_of(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    as_of_column: str,
    **columns: Running,
) -> DataFrame:
    """For each probe row, aggregate its key's facts at or before its ``as_of_column`` value.

    The two sides are unioned into one ordered sequence, which avoids a range join. They must not
    share column names other than the keys and ``as_of_column``.
    """

    def tag_side(side: DataFrame, is_probe: bool) -> DataFrame:
        return side.withColumns(
            {"_is_probe": lit(is_probe), "_tie": xxhash64(*side.columns)}
        )

    merged = tag_side(facts, False).unionByName(
        tag_side(probes, True), allowMissingColumns=True
    )
    aggregated = with_running_aggregates(
        merged, keys, [as_of_column, "_is_probe", "_tie"], **columns
    )
    return aggregated.filter("_is_probe").select(*probes.columns, *columns)


def _with_window_aggregates(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str],
    columns: dict[str, Running],
) -> DataFrame:
    # Spark sorts fastest when the first column's 8-byte sort prefix distinguishes the groups.
    window = Window.partitionBy(xxhash64(*group_keys), *group_keys).orderBy(*order)
    return rows.withColumns(
        {
            name: column.aggregate(column.value).over(window.rowsBetween(*column.frame))
            for name, column in columns.items()
        }
    )


def _assign_slices(
    rows: DataFrame, sort_key: Column, boundaries: pa.Table
) -> DataFrame:
    """Add ``_slice``: the number of boundaries at or below the sort key, or null for a null key."""
    list_array = pa.ListArray.from_arrays(
        [0, boundaries.num_rows], boundaries.to_struct_array().combine_chunks()
    )
    boundary_array = rows.sparkSession.createDataFrame(
        pa.table({"cuts": list_array})
    ).scalar()
    df = rows.withColumn("_point", sort_key)
    df = df.withColumn("_passed", when(isnotnull("_point"), 0))
    # Unroll the binary search into one projection per bit to stay within whole-stage codegen.
    index = col("_passed")
    for bit in reversed(range(boundaries.num_rows.bit_length())):
        next_index = index + (1 << bit)
        should_advance = try_element_at(boundary_array, next_index) <= col("_point")
        df = df.withColumn("_passed", when(should_advance, next_index).otherwise(index))
    # Keep the optimizer from tracing back through these projections: each would triple its work.
    return evaluate_once(df.drop("_point"), _slice=index).drop("_passed")


def _compute_carry_over(
    sliced: DataFrame, keys: Sequence[str], columns: dict[str, Running]
) -> DataFrame:
    """Compute the aggregates carried over between a key's slices, one row per (slice, hot key)."""
    partial_aggs = sliced.groupBy("_slice", struct(*keys).alias("_key")).agg(
        *(
            column.aggregate(column.value).alias(name)
            for name, column in columns.items()
        )
    )
    slice_window = Window.partitionBy("_key").orderBy("_slice")
    carry_over_columns = [
        column.aggregate(name)
        .over(
            slice_window.rowsBetween(
                *(
                    ENTIRE_PARTITION
                    if column.frame == ENTIRE_PARTITION
                    else PRECEDING_ROWS
                )
            )
        )
        .alias(f"_carried_{name}")
        for name, column in columns.items()
    ]
    return partial_aggs.select("_slice", "_key", *carry_over_columns)
