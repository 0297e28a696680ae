"""Jobs that take over from a topic's worker group, starting from its committed offsets.

Output is always written before its offsets are committed, so a failure in between loses no data.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, when

from millrace.functions.headers import destination
from millrace.functions.text import utf8
from millrace.operators.commits import (
    PARTITION,
    as_commits,
    unread_records,
    worker_offsets,
)
from millrace.operators.handlers import Handler, reply_records
from millrace.operators.joins import SideTable
from millrace.schemas import POSITION_COLUMNS
from millrace.sources.folders import NO_BATCH, BatchFolder
from millrace.sources.scratch import materialize
from millrace.sources.topics import TopicLog

RESUMED_SCHEMA = "topic string, partition_no int, offset_no bigint, value_text string, resumed_from bigint"


def resume(
    records: DataFrame, commits: DataFrame, output: BatchFolder, commit_log: BatchFolder
) -> DataFrame:
    """Store each group's unread records as text, commit their offsets, and return the records.

    Offsets committed to ``commit_log`` by earlier runs are also taken into account.
    """
    all_commits = commits.unionByName(commit_log.read())
    unread = unread_records(records, all_commits)
    stored = output.append(unread.withColumn("value_text", utf8("msg_value")))
    end_offsets = stored.groupBy(*PARTITION).agg(
        (F.max("offset_no") + 1).alias("next_offset")
    )
    commit_log.append(as_commits(end_offsets, all_commits))
    return stored


def reset_offsets(
    records: DataFrame, commits: DataFrame, since: datetime, commit_log: BatchFolder
) -> DataFrame:
    """Reset every worker group to the first record sent at or after ``since``; return a report.

    A partition with no such record is reset to its end offset. Timestamps can be out of order, so
    older records may follow the new offset, but no record at or after ``since`` precedes it.
    """
    all_commits = commits.unionByName(commit_log.read())
    offset = col("offset_no")
    first_offset_since = F.min(when(col("ts") >= since, offset))
    targets = records.groupBy(*PARTITION).agg(
        coalesce(first_offset_since, F.max(offset) + 1).alias("next_offset")
    )
    resets = SideTable.of(
        targets.join(worker_offsets(all_commits), list(PARTITION), "left"), PARTITION
    )
    was_read = coalesce(offset < col("committed_offset"), lit(False))
    is_before_target = offset < col("next_offset")
    report = materialize(
        resets.join(records, spread_by=["offset_no"])
        .groupBy(*PARTITION, "committed_offset", "next_offset")
        .agg(
            count_if(was_read & ~is_before_target).alias("n_redelivered"),
            count_if(is_before_target & ~was_read).alias("n_skipped"),
        )
    )
    commit_log.append(as_commits(report, all_commits))
    return report


def work_until_failure(
    requests: DataFrame, handler: Handler, reply_log: TopicLog, commit_log: BatchFolder
) -> DataFrame:
    """Process and commit each partition up to its first failed request, and return a report.

    ``handler`` takes a request's bytes and returns a struct of ``result`` and ``error``. It runs on
    all requests in parallel and results after a partition's first failure are discarded, so it
    should be free of side effects. Requests already committed in ``commit_log`` are skipped.
    """
    if commit_log.newest() != NO_BATCH:
        requests = unread_records(requests, commit_log.read())
    outcome = handler(col("msg_value")).alias("outcome")
    attempts = materialize(
        requests.select(
            *POSITION_COLUMNS, "headers", destination().alias("reply_topic"), outcome
        )
    ).select(
        *POSITION_COLUMNS, "headers", "reply_topic", "outcome.result", "outcome.error"
    )

    failed = attempts.filter(isnotnull("error"))
    first_failures = failed.groupBy(*PARTITION).agg(
        F.min("offset_no").alias("failed_offset")
    )
    joined = SideTable.of(first_failures, PARTITION).join(
        attempts, spread_by=["offset_no"]
    )
    is_handled = coalesce(col("offset_no") < col("failed_offset"), lit(True))
    has_reply = is_handled & isnotnull("result") & isnotnull("reply_topic")
    report = materialize(
        joined.groupBy(*PARTITION).agg(
            count_if(is_handled).alias("n_handled"),
            count_if(has_reply).alias("n_replies"),
            F.min("failed_offset").alias("failed_offset"),
            (F.max(when(is_handled, col("offset_no"))) + 1).alias("next_offset"),
            count_if(~is_handled).alias("n_waiting"),
        )
    )

    reply_log.append(reply_records(joined.filter(is_handled)))
    commit_log.append(as_commits(report, commit_log.read()))
    return report
