"""Count changelogs: topics keyed by word whose values are 8-byte counts or null tombstones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)

from millrace.functions.codecs import COUNT_BYTES, bytes_to_long, long_to_bytes
from millrace.functions.text import utf8
from millrace.operators.joins import lookup_join
from millrace.operators.keyed import last_per_key
from millrace.operators.running import Running, aggregate_as_of
from millrace.protocol import COUNT_TOPIC
from millrace.schemas import LOG_ORDER
from millrace.sources.tables import TableSpec
from millrace.sources.topics import build_records

# Validation results for a changelog record.
VALID_COUNT = "ok"
DELETE = "delete"
NO_KEY = "no_key"
BAD_LENGTH = "bad_length"

# Counts computed directly by a job.
WORD_COUNTS = TableSpec("word string, cnt bigint", keys=("word",), is_sorted=True)
# A compacted changelog. Tombstones are retained so an older record can't restore a deleted word.
COMPACTED_COUNTS = TableSpec(
    "word string, cnt bigint, partition_no int, offset_no bigint",
    keys=("word",),
    newest_by=LOG_ORDER,
    is_sorted=True,
)


def count_records(counts: DataFrame, topic: str = COUNT_TOPIC, **options) -> DataFrame:
    """Encode ``word`` and ``cnt`` as changelog records, passing options to ``build_records``."""
    value = long_to_bytes(col("cnt"))
    return build_records(
        counts, topic=lit(topic), key=col("word"), value=value, **options
    )


def decode_counts(records: DataFrame) -> DataFrame:
    """Add ``word``, ``verdict`` and ``cnt`` columns. ``cnt`` is null unless the count is valid."""
    verdict = (
        when(isnull("msg_key"), NO_KEY)
        .when(isnull("msg_value"), DELETE)
        .when(octet_length("msg_value") != COUNT_BYTES, BAD_LENGTH)
        .otherwise(VALID_COUNT)
    )
    count = when(isnotnull("msg_key"), bytes_to_long(col("msg_value")))
    return records.withColumns(
        {"word": utf8("msg_key"), "verdict": verdict, "cnt": count}
    )


def decode_changelog(records: DataFrame) -> DataFrame:
    """Decode the valid records of a changelog. A null ``cnt`` is a tombstone."""
    return _decode_valid_records(records).select(
        "word", "cnt", "ts", "partition_no", "offset_no"
    )


def compact_counts(records: DataFrame) -> DataFrame:
    """Return the latest change per word, including tombstones. Only those values are decoded."""
    changes = _decode_valid_records(records).select("word", "msg_value", *LOG_ORDER)
    return last_per_key(changes, ["word"], LOG_ORDER).select(
        "word",
        bytes_to_long(col("msg_value")).alias("cnt"),
        "partition_no",
        "offset_no",
    )


def drop_tombstones(compacted: DataFrame) -> DataFrame:
    """Filter out deleted words. Doing this before compaction would restore their old counts."""
    return compacted.filter(isnotnull("cnt"))


def current_counts(records: DataFrame) -> DataFrame:
    """Return the current ``word`` and ``cnt`` snapshot of a changelog."""
    return drop_tombstones(compact_counts(records)).select("word", "cnt")


def get_count(counts: DataFrame, word: str) -> DataFrame:
    """Return exactly one row with a word's count, which is null (not 0) if the word is absent."""
    matched = counts.filter(col("word") == word).agg(F.max("cnt").alias("cnt"))
    return matched.select(lit(word).alias("word"), "cnt")


def get_and_list(counts: DataFrame, word: str) -> DataFrame:
    """Union one word's count (``kind="get"``) with all counts (``kind="all"``)."""
    word_count = get_count(counts, word).select(lit("get").alias("kind"), "word", "cnt")
    return word_count.unionByName(
        counts.select(lit("all").alias("kind"), "word", "cnt")
    )


def lookup_counts(lookups: DataFrame, counts: DataFrame) -> DataFrame:
    """Join each lookup to its word's count, which is null if there is no exact match."""
    queries = lookups.select("lookup_id", "word").distinct()
    results = lookup_join(queries, counts, ["word"], spread_by=["lookup_id"])
    return results.select("lookup_id", "word", "cnt")


def lookup_counts_as_of(lookups: DataFrame, records: DataFrame) -> DataFrame:
    """Join each lookup to its word's count as of ``asked_at``, with that update's timestamp."""
    queries = lookups.select(
        "lookup_id", "word", col("asked_at").alias("ts")
    ).distinct()
    change = struct(*LOG_ORDER, "cnt", "ts").alias("change")
    changes = decode_changelog(records).select("word", "ts", change)
    results = aggregate_as_of(
        queries, changes, ["word"], "ts", winner=Running.max("change")
    )
    return results.select(
        "lookup_id", "word", "winner.cnt", col("winner.ts").alias("updated_at")
    )


def _decode_valid_records(records: DataFrame) -> DataFrame:
    return decode_counts(records).filter(col("verdict").isin(VALID_COUNT, DELETE))
