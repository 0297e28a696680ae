"""Jobs that export, import, rebuild, merge and restore word count topics and tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, try_add, when

from millrace.operators.counts import (
    BAD_LENGTH,
    NO_KEY,
    count_records,
    decode_counts,
    compact_counts,
    drop_tombstones,
)
from millrace.operators.keyed import last_per_key
from millrace.operators.words import count_tokens
from millrace.protocol import COUNT_TOPIC
from millrace.schemas import LOG_ORDER
from millrace.sources.rejects import RejectSink
from millrace.sources.scratch import cached
from millrace.sources.tables import VersionedTable, TableSpec
from millrace.sources.topics import TopicLog

COUNT_HISTORY = TableSpec(
    "partition_no int, offset_no bigint, ts timestamp, word string, cnt bigint",
    keys=("partition_no", "offset_no"),
)
RESTORED_COUNTS = TableSpec(
    "word string, restored_cnt bigint, added_cnt bigint, cnt bigint", keys=("word",)
)


def export_word_counts(
    texts: DataFrame, log: TopicLog, column: str = "text", topic: str = COUNT_TOPIC
) -> None:
    """Count the tokens of a text column and publish one record per word."""
    log.append(count_records(count_tokens(texts, col(column)), topic))


def import_counts(
    changelog: DataFrame, history: VersionedTable, rejects: RejectSink
) -> DataFrame:
    """Store counts and tombstones without compaction; return every record with its ``verdict``."""
    decoded = decode_counts(changelog)
    history.replace(rejects.screen(decoded, NO_KEY, BAD_LENGTH))
    return decoded


def rebuild_count_table(
    changelog: DataFrame, table: VersionedTable, rejects: RejectSink
) -> None:
    """Overwrite the table with the compacted counts from a full changelog."""
    table.replace(
        compact_counts(rejects.screen(decode_counts(changelog), NO_KEY, BAD_LENGTH))
    )


def merge_counts(changelog_batch: DataFrame, table: VersionedTable) -> DataFrame:
    """Upsert a changelog batch into a compacted count table and report each word's ``change``.

    Conflicts are resolved by log position, so batches may overlap, repeat or arrive out of order.
    Only rows from the batch are written.
    """
    before = drop_tombstones(table.read()).select("word", col("cnt").alias("old_cnt"))
    table.upsert(compact_counts(changelog_batch))
    after = drop_tombstones(table.read()).select("word", col("cnt").alias("new_cnt"))
    change_type = (
        when(isnull("old_cnt"), "inserted")
        .when(isnull("new_cnt"), "deleted")
        .when(col("old_cnt") != col("new_cnt"), "updated")
        .otherwise("unchanged")
    )
    return before.join(after, "word", "full").withColumn("change", change_type)


def restore_counts(
    changelog: DataFrame,
    lines: DataFrame,
    table: VersionedTable,
    log: TopicLog,
    topic: str = COUNT_TOPIC,
) -> None:
    """Restore counts from their changelog, add new lines, and publish the counts that changed.

    A sum that overflows 64 bits is stored as null. It is not published, since a null value would
    be a tombstone. A word already in the changelog keeps the partition of the record it was
    restored from.
    """
    records = decode_counts(changelog).filter(col("verdict") != NO_KEY)
    is_usable = (col("verdict") != BAD_LENGTH).alias("is_usable")
    changes = records.select(
        "word", is_usable, *LOG_ORDER, col("cnt").alias("restored_cnt")
    )
    restored = last_per_key(changes, ["word"], ["is_usable", *LOG_ORDER])
    added = count_tokens(lines).withColumnRenamed("cnt", "added_cnt")
    joined = restored.join(added, "word", "full").fillna({"added_cnt": 0})
    joined = joined.filter(isnotnull("restored_cnt") | (col("added_cnt") > 0))
    total = try_add(coalesce("restored_cnt", lit(0)), "added_cnt")
    with cached(joined.withColumn("cnt", total)) as total_counts:
        table.replace(total_counts)
        changed = drop_tombstones(total_counts).filter(col("added_cnt") > 0)
        log.append(count_records(changed, topic, partition=col("partition_no")))
