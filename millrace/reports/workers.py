"""Task worker reports: throughput, latency and restarts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, lag, lit, when

from millrace.functions.times import (
    MINUTE,
    floor_time,
    millis_between,
    shift_time,
    utc_day,
)
from millrace.operators.joins import SideTable, lookup_join
from millrace.operators.keyed import first_per_key
from millrace.operators.percentiles import exact_percentiles
from millrace.operators.running import Running, with_running_aggregates
from millrace.operators.tasks import read_replies, aggregate_submissions
from millrace.protocol import OK
from millrace.schemas import SENT_ORDER
from millrace.sources.scratch import materialize


def build_scorecard(replies: DataFrame, statuses: DataFrame) -> DataFrame:
    """Compute reply counts, failure counts and latency percentiles per worker and UTC day.

    Only a worker's first reply to each task is counted.
    """
    worker_replies = read_replies(replies, "state", "worker").filter(
        isnotnull("worker")
    )
    first_replies = materialize(
        first_per_key(worker_replies, ["id", "worker"], SENT_ORDER)
    )
    latencies = lookup_join(
        first_replies, aggregate_submissions(statuses), ["id"], spread_by=["worker"]
    ).withColumns(
        {"day": utc_day("ts"), "delay_ms": millis_between("submitted_at", "ts")}
    )
    return exact_percentiles(
        latencies,
        ["worker", "day"],
        "delay_ms",
        percents={"p50_ms": 50, "p95_ms": 95},
        counts={"n_answers": lit(True), "n_not_ok": ~col("state").eqNullSafe(OK)},
    )


def detect_replay_bursts(
    replies: DataFrame, replay_after: timedelta = 10 * MINUTE, gap: timedelta = MINUTE
) -> DataFrame:
    """Sessionize each worker's replayed replies into bursts, which typically follow a restart.

    A reply is a replay if it is sent more than ``replay_after`` after the worker's first reply to
    that task. Inactivity longer than ``gap`` ends a burst.
    """
    worker_replies = read_replies(replies, "worker").filter(isnotnull("worker"))
    with_first_ts = with_running_aggregates(
        materialize(worker_replies),
        ["id", "worker"],
        SENT_ORDER,
        first_at=Running.min("ts"),
    )
    replays = with_first_ts.filter(col("ts") > shift_time("first_at", replay_after))
    replays = materialize(
        replays.withColumn("slot", floor_time("ts", gap)).drop("first_at")
    )

    # A gap-sized time bucket cannot span two bursts, so the window needs only one row per bucket.
    buckets = replays.groupBy("worker", "slot").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    window = Window.partitionBy("worker").orderBy("slot")
    is_same_burst = col("first") <= shift_time(lag("last").over(window), gap)
    burst_starts = buckets.withColumn(
        "start", when(is_same_burst, None).otherwise(col("first"))
    )
    bursts = burst_starts.select(
        "worker", "slot", F.max("start").over(window).alias("started_at")
    )

    return (
        SideTable.of(bursts, ["worker", "slot"])
        .join(replays, spread_by=SENT_ORDER, how="inner")
        .groupBy("worker", "started_at")
        .agg(
            F.max("ts").alias("ended_at"),
            count("*").alias("n_replays"),
            count_distinct("id").alias("n_tasks"),
        )
    )
