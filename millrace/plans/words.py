"""Pipelines over the ``text_lines`` topic and the ``documents`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs import sketches
from millrace.jobs.counts import export_word_counts
from millrace.operators import words
from millrace.operators.counts import (
    WORD_COUNTS,
    current_counts,
    decode_counts,
    get_and_list,
)
from millrace.operators.keyed import last_per_key
from millrace.operators.skew import ensure_min_partitions
from millrace.protocol import COUNT_TOPIC, DEFAULT_WORD
from millrace.reports import words as reports
from millrace.schemas import LOG_ORDER
from millrace.sources.dataset import Dataset
from millrace.streaming import words as streams
from millrace.workspace import Workspace

_OCCURRENCE = ("partition_no", "offset_no", "word_no", "word")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in ``documents`` and export the counts to a topic."""
    log = Workspace.temporary(spark).log(COUNT_TOPIC)
    export_word_counts(
        ensure_min_partitions(Dataset(spark, data_dir).table("documents")), log
    )
    return decode_counts(log.read()).select("word", "cnt")


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish running word counts as a changelog and return the latest record per word."""
    workspace = Workspace.temporary(spark)
    log = workspace.log(COUNT_TOPIC)
    lines = Dataset(spark, data_dir).stream("text_lines")
    streams.publish_word_counts(
        lines, log, workspace.reader("counter")
    ).awaitTermination()
    published = log.read().select("msg_key", "msg_value", *LOG_ORDER)
    latest = decode_counts(last_per_key(published, ["msg_key"], LOG_ORDER))
    return latest.select("word", "cnt", F.hex("msg_value").alias("value_hex"))


def word_count_store_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream word counts into a named store, then run a point lookup and a full scan."""
    workspace = Workspace.temporary(spark)
    store = workspace.table("word-counts", WORD_COUNTS)
    lines = Dataset(spark, data_dir).stream("text_lines")
    streams.store_word_counts(
        lines, store, workspace.reader("counter")
    ).awaitTermination()
    return get_and_list(store.read(), DEFAULT_WORD)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into words, one row per occurrence."""
    return words.tokenize(Dataset(spark, data_dir).records("text_lines")).select(
        *_OCCURRENCE
    )


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the text topic's records per key."""
    return reports.count_by_key(Dataset(spark, data_dir).records("text_lines"))


def word_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the running count for each word occurrence, with its source partition and offset."""
    lines = Dataset(spark, data_dir).records("text_lines")
    return words.build_token_changelog(lines).select(*_OCCURRENCE, "cnt")


def word_count_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a count update for each word occurrence in the stream and return all updates."""
    workspace = Workspace.temporary(spark)
    log = workspace.log(COUNT_TOPIC)
    lines = Dataset(spark, data_dir).stream("text_lines")
    streams.publish_every_count(
        lines, log, workspace.reader("counter")
    ).awaitTermination()
    return decode_counts(log.read()).select("word", "cnt")


def word_count_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of word counts per event-time hour."""
    workspace = Workspace.temporary(spark)
    store = workspace.table("hourly-counts", streams.HOURLY_COUNTS)
    lines = Dataset(spark, data_dir).stream("text_lines")
    streams.store_hourly_counts(
        lines, store, workspace.reader("counter")
    ).awaitTermination()
    return store.read()


def line_enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed line with the current counts from the ``count_updates`` changelog."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.temporary(spark)
    output = workspace.folder("enriched-lines", streams.ENRICHED_LINES_SCHEMA)
    lines = dataset.stream("text_lines")
    counts = current_counts(dataset.records("count_updates"))
    streams.enrich_lines(
        lines, counts, output, workspace.reader("enricher")
    ).awaitTermination()
    return output.read()


def top_words_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per day, with their previous-day counts."""
    return reports.top_words_daily(Dataset(spark, data_dir).records("text_lines"))


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily growth of the word-count state, which never expires."""
    return reports.vocabulary_growth(Dataset(spark, data_dir).records("text_lines"))


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct word counts from stored daily sketches."""
    sketch_table = Workspace.temporary(spark).table(
        "vocabulary", sketches.DAILY_VOCABULARY
    )
    sketches.summarise_vocabulary(
        Dataset(spark, data_dir).records("text_lines"), sketch_table
    )
    return sketches.vocabulary_estimates(sketch_table)


def heavy_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (words with at least 0.1% of all occurrences) using fixed-size state."""
    workspace = Workspace.temporary(spark)
    sketch_table = workspace.table("heavy-words", streams.HEAVY_HITTERS)
    lines = Dataset(spark, data_dir).stream("text_lines")
    streams.track_heavy_hitters(
        lines, sketch_table, workspace.reader("tracker")
    ).awaitTermination()
    return streams.heavy_words(sketch_table)


def word_lookup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for ``word_lookups`` from a count-min sketch instead of the full table."""
    dataset = Dataset(spark, data_dir)
    sketch_table = Workspace.temporary(spark).table(
        "frequencies", sketches.FREQUENCY_CELLS
    )
    sketch = sketches.CountMinSketch(sketch_table)
    sketch.build(dataset.records("text_lines"))
    return sketch.estimate(
        dataset.table("word_lookups").select("lookup_id", "word").distinct()
    )
