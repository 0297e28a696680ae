"""Streaming word count jobs.

None of these jobs sets a watermark, so arbitrarily late lines still update the counts. Counts are
pre-aggregated before the shuffle, so a frequent word reaches the state store as one row per task.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_size,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    nth_value,
    nvl2,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.text import utf8, words
from millrace.functions.times import HOUR, floor_time
from millrace.operators.counts import count_records
from millrace.operators.joins import SideTable
from millrace.operators.skew import get_shuffle_parallelism, ensure_min_partitions
from millrace.operators.words import count_tokens, count_words, tokenize
from millrace.protocol import COUNT_TOPIC
from millrace.sources.folders import BatchFolder
from millrace.sources.scratch import materialize
from millrace.sources.tables import VersionedTable, TableSpec
from millrace.sources.topics import TopicLog
from millrace.streaming.keyed_state import count_per_batch
from millrace.streaming.reader import Reader

HOURLY_COUNTS = TableSpec(
    "hour_start timestamp, word string, cnt bigint", keys=("hour_start", "word")
)
# The row with a null word holds the exact total number of occurrences.
HEAVY_HITTERS = TableSpec("word string, cnt bigint", keys=("word",))
ENRICHED_LINES_SCHEMA = (
    "partition_no int, offset_no bigint, n_words int, n_known int, "
    "rarest_word string, rarest_cnt bigint"
)

HEAVY_HITTER_THRESHOLD = 0.001

_MAX_ARRAY_LENGTH = 1 << 20


def publish_word_counts(
    lines: DataFrame, log: TopicLog, reader: Reader, topic: str = COUNT_TOPIC
) -> StreamingQuery:
    """Publish each word's running count, at most once per micro-batch."""
    return reader.start_stateful(
        count_tokens(lines),
        lambda changed, token: log.append(count_records(changed, topic), token),
    )


def publish_every_count(
    lines: DataFrame, log: TopicLog, reader: Reader, topic: str = COUNT_TOPIC
) -> StreamingQuery:
    """Publish each word's running count (1, 2, 3, ...) as one update per occurrence, in order.

    Updates are derived from the word's new total and its delta in the micro-batch, which avoids
    numbering or shuffling the individual occurrences.
    """
    # Each word has one row per micro-batch, which Spark merges after the stored state.
    grouped = count_per_batch(tokenize(lines), "word").groupBy("word")
    totals = grouped.agg(F.sum("count").alias("total"), last("count").alias("added"))

    def write_batch(changed: DataFrame, token: str) -> None:
        updates = _expand_running_counts(materialize(changed))
        log.append(
            count_records(updates, topic, sequence=["cnt"], presorted=True), token
        )

    return reader.start(totals, write_batch, "update")


def store_word_counts(
    lines: DataFrame, table: VersionedTable, reader: Reader
) -> StreamingQuery:
    """Upsert word counts into a table that can be queried while the stream runs."""
    return reader.start_stateful(count_tokens(lines), table.upsert)


def store_hourly_counts(
    lines: DataFrame, table: VersionedTable, reader: Reader
) -> StreamingQuery:
    """Upsert word counts per UTC hour of event time. Late lines update their original hour."""
    hourly_counts = count_words(lines, hour_start=floor_time("ts", HOUR))
    return reader.start_stateful(hourly_counts, table.upsert)


def track_heavy_hitters(
    lines: DataFrame,
    summary: VersionedTable,
    reader: Reader,
    threshold: float = HEAVY_HITTER_THRESHOLD,
) -> StreamingQuery:
    """Maintain the summary that :func:`heavy_words` uses to find words above a relative frequency.

    This is a Misra-Gries summary with k = ``ceil(4 / threshold)`` counters, merged per batch as in
    Agarwal et al., "Mergeable Summaries" (2012): sum the counts, then subtract the (k + 1)-th largest.
    """
    n_counters = math.ceil(4 / threshold)

    def write_batch(batch: DataFrame, token: str) -> None:
        combined = _explode_words_with_totals(batch).unionByName(summary.read())
        merged = combined.groupBy("word").agg(F.sum("cnt").alias("cnt"))
        summary.replace(_prune_summary(merged, n_counters), token)

    return reader.start(lines, write_batch)


def heavy_words(
    summary: VersionedTable, threshold: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Return all words with a relative frequency of at least ``threshold``, and none below 75% of it.

    ``est_cnt`` never overestimates, and underestimates by at most ``threshold / 4`` of the total count.
    """
    counts = summary.read()
    total = counts.filter(isnull("word")).select("cnt").scalar()
    estimates = counts.select(
        "word", col("cnt").alias("est_cnt"), total.alias("n_words")
    )
    is_heavy_hitter = col("est_cnt") >= 0.75 * threshold * col("n_words")
    return estimates.filter(isnotnull("word") & is_heavy_hitter)


def enrich_lines(
    lines: DataFrame, counts: DataFrame, output: BatchFolder, reader: Reader
) -> StreamingQuery:
    """Enrich each line with the number of its words found in ``counts`` and the rarest of them.

    The lookup table is a snapshot taken when the stream starts. A small table is broadcast to avoid
    shuffling the words; a larger one is joined with hot keys salted.
    """
    lookup = SideTable.of(counts.select("word", "cnt"), ["word"])
    line_keys = ("offset_no", "partition_no")

    def write_batch(batch: DataFrame, token: str) -> None:
        word = explode_outer(words(utf8("msg_value"))).alias("word")
        exploded = ensure_min_partitions(batch).select(*line_keys, word)
        rarest = F.min(when(isnotnull("cnt"), struct("cnt", "word")))
        enriched = (
            lookup.join(exploded, spread_by=line_keys)
            .groupBy(*line_keys)
            .agg(
                count("word").cast("int").alias("n_words"),
                count("cnt").cast("int").alias("n_known"),
                rarest["word"].alias("rarest_word"),
                rarest["cnt"].alias("rarest_cnt"),
            )
        )
        output.append(enriched, token)

    return reader.start(lines, write_batch)


def _explode_words_with_totals(lines: DataFrame) -> DataFrame:
    """Return a row with ``cnt`` 1 per occurrence, plus a null-word row with each line's word count."""
    tokenized = lines.select(words(utf8("msg_value")).alias("words"))
    word_or_null = explode(array_append("words", lit(None).cast("string")))
    exploded = tokenized.withColumn("n_words", array_size("words")).withColumn(
        "word", word_or_null
    )
    return exploded.select("word", nvl2("word", lit(1), "n_words").alias("cnt"))


def _prune_summary(counts: DataFrame, n_counters: int) -> DataFrame:
    """Keep the total row and the top ``n_counters`` words, decrementing each word by the next count."""
    cutoff_rank = n_counters + 2
    by_count = (desc("cnt"), asc_nulls_first("word"))
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    cutoff_count = nth_value("cnt", cutoff_rank).over(
        Window.orderBy(*by_count).rowsBetween(*full_frame)
    )
    decrement = coalesce(when(isnotnull("word"), cutoff_count), lit(0))
    top_counts = counts.orderBy(*by_count).limit(cutoff_rank)
    return top_counts.withColumn("cnt", col("cnt") - decrement).filter(col("cnt") > 0)


def _expand_running_counts(totals: DataFrame) -> DataFrame:
    """Return one row per ``cnt`` increment up to each word's new total, sorted by word and count.

    Only count ranges are sorted. Splitting them into chunks the size of the average delta at most
    doubles their number, and gives no task more than twice an even share of the updates.
    """
    chunk_size = math.ceil(totals.agg(avg("added")).first()[0] or 1)
    first_count = col("total") - col("added") + 1
    chunks = _explode_range(totals, "start", first_count, col("total"), chunk_size)
    partitioned = chunks.repartitionByRange(
        get_shuffle_parallelism(totals.sparkSession), "word", "start"
    )
    end = least("total", col("start") + (chunk_size - 1))
    return _explode_range(
        partitioned.sortWithinPartitions("word", "start"), "cnt", col("start"), end, 1
    )


def _explode_range(
    df: DataFrame, output_col: str, start: Column, end: Column, step: int
) -> DataFrame:
    """Explode each row over an inclusive range, in two stages to limit array size."""
    stride = step * _MAX_ARRAY_LENGTH
    chunks = df.withColumn("_from", explode(sequence(start, end, lit(stride))))
    chunk_end = least(end, col("_from") + (stride - 1))
    return chunks.withColumn(
        output_col, explode(sequence("_from", chunk_end, lit(step)))
    ).drop("_from")
