"""Skew-tolerant joins between a large DataFrame and a lookup table with few rows per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, xxhash64

from millrace.functions.text import byte_length
from millrace.operators.skew import plan_hot_key_splits
from millrace.sources.scratch import materialize

# Session config key for the maximum measured size, in bytes, of a broadcast table.
MAX_BROADCAST_SETTING = "spark.millrace.maxBroadcastBytes"
_MAX_BROADCAST_BYTES = 64 << 20
# Per-row overhead in a broadcast table, in addition to the size of the values.
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class SideTable:
    """A lookup table that is usually small but grows with the data, materialized and sized once.

    It is broadcast if it fits within the threshold, which avoids shuffling the other side.
    Otherwise, joins fall back to :func:`lookup_join`.
    """

    rows: DataFrame
    keys: Sequence[str]
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "SideTable":
        """Materialize a snapshot of the DataFrame and check whether it can be broadcast."""
        materialized = materialize(df)
        return cls(materialized, keys, fits_broadcast(materialized))

    def join(
        self, df: DataFrame, spread_by: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join a DataFrame to this table. See :func:`lookup_join` for the arguments."""
        if self.is_small:
            return df.join(broadcast(self.rows), list(self.keys), how)
        return lookup_join(df, self.rows, self.keys, spread_by, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame of primitive columns fits within the broadcast threshold."""
    limit = int(
        df.sparkSession.conf.get(MAX_BROADCAST_SETTING, str(_MAX_BROADCAST_BYTES))
    )
    lengths = (byte_length(col(name).cast("string")) for name in df.columns)
    row_bytes = sum(lengths, lit(_ROW_OVERHEAD_BYTES).cast("long"))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    row_weight: int = 1,
) -> DataFrame:
    """Join a DataFrame to a lookup table of any size, spreading hot keys across tasks.

    Hot-key rows are salted with a hash of ``spread_by``, which should distinguish them. Only the
    lookup rows for hot keys are replicated per salt. Join keys must have the same types on both
    sides. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. ``row_weight`` is passed to
    :func:`~millrace.operators.skew.plan_hot_key_splits`.
    """
    splits = plan_hot_key_splits(df, keys, row_weight=row_weight)
    if not splits.num_rows:
        return df.join(lookup_df, list(keys), how)
    # A hot key holds at least half a task's share of rows, so there are at most two per task.
    salt_counts = splits.group_by("_key_hash").aggregate([([], "count_all")])
    salt_counts = df.sparkSession.createDataFrame(
        salt_counts.rename_columns({"count_all": "_salts"})
    )

    def with_salt_counts(side: DataFrame) -> DataFrame:
        hashed = side.withColumn("_key_hash", xxhash64(*keys))
        return hashed.join(broadcast(salt_counts), "_key_hash", "left").fillna(
            {"_salts": 1}
        )

    row_salt = pmod(xxhash64(*spread_by), col("_salts"))
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    salted = with_salt_counts(df).select(*df.columns, row_salt.alias("_salt"))
    replicated = with_salt_counts(lookup_df).select(
        *lookup_df.columns, all_salts.alias("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
