"""Persisted sketches of a text topic, with a size bounded independently of its vocabulary."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from millrace.functions.times import utc_day
from millrace.operators.words import explode_words
from millrace.sources.tables import VersionedTable, TableSpec

DAILY_VOCABULARY = TableSpec("day date, n_words bigint, sketch binary", keys=("day",))
FREQUENCY_CELLS = TableSpec("cell bigint, cnt bigint", keys=("cell",))

# 2^14 HyperLogLog registers: at most 16 KB a day, for a standard error below 1%.
_REGISTER_BITS = 14
# Broadcast threshold for a count-min sketch: 64 MB of counters.
_MAX_BROADCAST_CELLS = 1 << 22


def summarise_vocabulary(lines: DataFrame, summaries: VersionedTable) -> None:
    """Store each UTC day's word count and a mergeable HyperLogLog sketch of its distinct words."""
    daily = explode_words(lines, day=utc_day("ts")).groupBy("day")
    summaries.replace(
        daily.agg(
            count("*").alias("n_words"),
            hll_sketch_agg("word", _REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_distinct_words(
    summaries: VersionedTable, start_day: date, end_day: date
) -> DataFrame:
    """Estimate distinct words over an inclusive date range, as one row with ``est_distinct``."""
    daily_sketches = summaries.read().filter(col("day").between(start_day, end_day))
    return daily_sketches.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("est_distinct")
    )


def vocabulary_estimates(summaries: VersionedTable) -> DataFrame:
    """Estimate daily and cumulative distinct words. The global window has only one row per day."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("day"))
    return summaries.read().select(
        "day",
        "n_words",
        hll_sketch_estimate("sketch").alias("est_distinct"),
        hll_sketch_estimate(cumulative_sketch).alias("est_stored"),
    )


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005) stored as a table of counters.

    Every word adds its count to one cell in each of ``depth`` rows. Its estimate is the minimum of
    those cells and never undercounts. For N total words, the error exceeds ``e * N`` with a
    probability of at most ``(1 / (e * width)) ** depth``; by default, below one in ten thousand for
    an ``e`` of 0.0001. Query a table with the same ``depth`` and ``width`` used to build it.
    """

    cells: VersionedTable
    depth: int = 5
    width: int = 1 << 16

    def build(self, lines: DataFrame) -> None:
        """Rebuild the sketch from ``lines``. Only each task's partial counts are shuffled."""
        cell_ids = explode_words(lines).select(
            explode(array(self._cells())).alias("cell")
        )
        self.cells.replace(cell_ids.groupBy("cell").agg(count("*").alias("cnt")))

    def estimate(self, words: DataFrame) -> DataFrame:
        """Add ``est_cnt`` for each row's ``word``; null for a null word."""
        counters = self.cells.read()
        if self.depth * self.width <= _MAX_BROADCAST_CELLS:
            counters = broadcast(counters)
        with_counts = words
        for row, cell in enumerate(self._cells()):
            joined = with_counts.withColumn("cell", cell).join(counters, "cell", "left")
            with_counts = joined.withColumnRenamed("cnt", f"cnt_{row}").drop("cell")
        cell_counts = array(
            [coalesce(f"cnt_{row}", lit(0)) for row in range(self.depth)]
        )
        estimate = when(isnotnull("word"), array_min(cell_counts))
        return with_counts.select(*words.columns, estimate.alias("est_cnt"))

    def _cells(self) -> list[Column]:
        return [
            pmod(xxhash64(lit(row), "word"), lit(self.width)) + row * self.width
            for row in range(self.depth)
        ]
