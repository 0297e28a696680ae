"""Plans for the ``count_updates`` changelog."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.jobs import counts as jobs
from millrace.operators import counts
from millrace.protocol import COUNT_TOPIC, DEFAULT_WORD
from millrace.reports.counts import audit_changelog
from millrace.sources.dataset import Dataset
from millrace.streaming.tables import materialize_counts
from millrace.workspace import Workspace

NEW_SLICE_START = datetime(2025, 3, 14, tzinfo=UTC)


def count_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the count table from its changelog, then look up one word and list all counts."""
    workspace = Workspace.temporary(spark)
    table = workspace.table("counts", counts.COMPACTED_COUNTS)
    changelog = Dataset(spark, data_dir).records("count_updates")
    jobs.rebuild_count_table(changelog, table, workspace.rejects("counts"))
    return counts.get_and_list(counts.drop_tombstones(table.read()), DEFAULT_WORD)


def count_table_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the changelog stream into a table and return the current counts."""
    workspace = Workspace.temporary(spark)
    table = workspace.table("counts", counts.COMPACTED_COUNTS)
    rejects = workspace.rejects("counts")
    changelog = Dataset(spark, data_dir).stream("count_updates")
    materialize_counts(
        changelog, table, rejects, workspace.reader("folder")
    ).awaitTermination()
    return counts.drop_tombstones(table.read())


def count_table_merge(
    spark: SparkSession, data_dir: str, slice_start: datetime = NEW_SLICE_START
) -> DataFrame:
    """Snapshot the table as of ``slice_start``, merge later records, and report the changes."""
    table = Workspace.temporary(spark).table("counts", counts.COMPACTED_COUNTS)
    changelog = Dataset(spark, data_dir).records("count_updates")
    is_before_cutoff = col("ts") < slice_start
    table.replace(counts.compact_counts(changelog.filter(is_before_cutoff)))
    return jobs.merge_counts(changelog.filter(~is_before_cutoff), table)


def count_topic_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the changelog as typed rows, with a validation result for each record."""
    workspace = Workspace.temporary(spark)
    changelog = Dataset(spark, data_dir).records("count_updates")
    history = workspace.table("count-history", jobs.COUNT_HISTORY)
    validated = jobs.import_counts(changelog, history, workspace.rejects("counts"))
    return validated.select("partition_no", "offset_no", "word", "verdict", "cnt")


def word_count_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the counts from the changelog, then resume counting from ``text_lines``."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.temporary(spark)
    changelog = dataset.records("count_updates")
    table = workspace.table("counts", jobs.RESTORED_COUNTS)
    log = workspace.log(COUNT_TOPIC, follows=changelog)
    jobs.restore_counts(changelog, dataset.records("text_lines"), table, log)
    return table.read()


def table_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current count for each row of ``word_lookups``."""
    dataset = Dataset(spark, data_dir)
    table = counts.current_counts(dataset.records("count_updates"))
    return counts.lookup_counts(dataset.table("word_lookups"), table)


def count_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the count for each row of ``word_lookups`` as of its request time."""
    dataset = Dataset(spark, data_dir)
    return counts.lookup_counts_as_of(
        dataset.table("word_lookups"), dataset.records("count_updates")
    )


def count_changelog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the changelog for signs of replays, lost updates and resets, per word."""
    return audit_changelog(Dataset(spark, data_dir).records("count_updates"))
