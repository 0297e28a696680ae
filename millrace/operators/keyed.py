"""Select rows per key. Rows are reduced map-side before the shuffle, so hot keys add no cost."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order``, with optional aggregates over all its rows."""
    return _pick_per_key(F.min, df, keys, order, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's last row by ``order``, with optional aggregates over all its rows."""
    return _pick_per_key(F.max, df, keys, order, aggregates)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``place``.

    Spark applies the limit before the shuffle as long as ``n`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def _pick_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in (*keys, *order)]
    selected = df.groupBy(*keys).agg(
        agg_func(struct(*order, *value_columns)).alias("_row"),
        *(value.alias(name) for name, value in aggregates.items()),
    )
    return selected.select(*keys, "_row.*", *aggregates).select(
        *df.columns, *aggregates
    )
