"""Health checks for count changelogs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_add

from millrace.operators.counts import decode_changelog
from millrace.operators.running import with_previous
from millrace.schemas import LOG_ORDER


def audit_changelog(changelog: DataFrame) -> DataFrame:
    """Summarize the changes between consecutive counts for each word.

    A healthy counter only increments by one. Repeats indicate replays, jumps indicate merged or
    lost updates, and drops indicate resets. The first count after a tombstone is not compared.
    """
    changes = decode_changelog(changelog).drop("ts")
    transitions = with_previous(changes, ["word"], LOG_ORDER, "cnt", "previous")
    count, previous = col("cnt"), col("previous")
    expected_count = try_add(previous, lit(1))
    return transitions.groupBy("word").agg(
        F.count(count).alias("n_counts"),
        count_if(count.isNull()).alias("n_deletes"),
        count_if(count == expected_count).alias("n_steps"),
        count_if(count > expected_count).alias("n_jumps"),
        count_if(count == previous).alias("n_repeats"),
        count_if(count < previous).alias("n_drops"),
    )
