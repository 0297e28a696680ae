"""Migrate topics to a new store without any consumer group skipping or reprocessing a record."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from millrace.operators.commits import PARTITION
from millrace.operators.keyed import last_per_key
from millrace.operators.running import Running, aggregate_as_of, with_running_aggregates
from millrace.schemas import COMMITS_SCHEMA
from millrace.sources.folders import BatchFolder
from millrace.sources.scratch import materialize
from millrace.sources.topics import ORIGIN, FolderLog

MIGRATED_ORIGIN = "old_offset bigint"
MIGRATED_COMMITS = f"{COMMITS_SCHEMA}, old_offset bigint"

# A store is populated by a single migration, so all reruns can share one idempotency token.
_TOKEN = "migration"


def migrate_topics(
    records: DataFrame,
    commits: DataFrame,
    target_log: FolderLog,
    commit_log: BatchFolder,
) -> None:
    """Copy records to an empty log, renumber each partition from 0, and translate the commits.

    A group's new offset is the number of records before its old offset. Offsets are committed only
    after all records have been copied, and an interrupted migration is safe to rerun.
    """
    numbered = with_running_aggregates(
        records, PARTITION, ["offset_no"], place=Running.count()
    )
    origin = struct(col("offset_no").alias("old_offset"))
    renumbered = numbered.withColumns({ORIGIN: origin, "offset_no": col("place") - 1})
    migrated = target_log.mirror(renumbered, _TOKEN)

    latest = last_per_key(
        commits, ["group_name", *PARTITION], ["committed_at", "next_offset"]
    )
    old_offsets = materialize(latest.withColumnRenamed("next_offset", "old_offset"))
    offset_map = migrated.select(
        *PARTITION, (col("origin.old_offset") + 1).alias("old_offset"), "offset_no"
    )
    new_offset = Running.max(coalesce(col("offset_no") + 1, lit(0)))
    commit_log.append(
        aggregate_as_of(
            old_offsets, offset_map, PARTITION, "old_offset", next_offset=new_offset
        ),
        _TOKEN,
    )
