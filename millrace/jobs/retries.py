"""Retry calls that timed out waiting for a reply."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from millrace.functions.times import MINUTE, shift_time
from millrace.operators.calls import ROUTE, calls, routed_replies
from millrace.operators.keyed import last_per_key
from millrace.schemas import SENT_ORDER
from millrace.sources.topics import TopicLog, build_records

RETRIED_ORIGIN = "n_attempts bigint, last_sent_at timestamp"


def retry_calls(
    requests: DataFrame,
    replies: DataFrame,
    log: TopicLog,
    timeout: timedelta = 5 * MINUTE,
) -> None:
    """Resend the latest attempt of each call that has had no reply for at least ``timeout``.

    Calls with the same topic and route are attempts of the same request. Age is measured against
    the latest request timestamp, so results on archived data don't depend on when the job runs.
    """
    attempts = calls(requests).drop("msg_key")
    latest = last_per_key(
        attempts, ["topic", *ROUTE], SENT_ORDER, n_attempts=count("*")
    )
    overdue = latest.filter(
        shift_time("ts", timeout) <= requests.agg(F.max("ts")).scalar()
    )
    unanswered = overdue.join(
        routed_replies(replies).select(*ROUTE).distinct(), [*ROUTE], "anti"
    )
    log.append(
        build_records(
            unanswered,
            topic=col("topic"),
            value=col("msg_value"),
            headers=col("headers"),
            origin=["n_attempts", col("ts").alias("last_sent_at")],
        )
    )
