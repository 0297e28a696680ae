"""Tests for reports, using inputs small enough to verify by hand."""

from millrace.reports import tasks
from millrace.schemas import COMMITS_SCHEMA
from tests.support import at, call, frame, record, rows, topic


def create_commits_df(spark, *offsets_and_seconds, group="svc_group"):
    return frame(
        spark,
        COMMITS_SCHEMA,
        *((group, "svc", 0, n, at(s)) for n, s in offsets_and_seconds),
    )


def task(task_id, state, second=0, worker=1):
    return record(
        f"{{id: '{task_id}', state: '{state}', worker: {worker}}}", second=second
    )


def test_two_replies_from_same_worker_meet_only_lenient_quorum(spark):
    replies = [
        task("a", "OK"),
        task("a", "OK"),
        task("b", "OK"),
        task("b", "OK", worker=2),
    ]
    audit = tasks.audit_quorum(topic(spark, *replies))
    assert rows(audit, "id", "state", "strict_state") == [
        ("a", "OK", "PENDING"),
        ("b", "OK", "OK"),
    ]


def test_quorum_latency_is_measured_from_first_submission_to_second_reply(spark):
    statuses = topic(
        spark, task("a", "INITIAL", 3), task("a", "INITIAL", 1), task("b", "INITIAL")
    )
    replies = topic(spark, *(task("a", "FAILED", second) for second in (9, 2, 4)))
    lifecycles = rows(
        tasks.compute_lifecycles(statuses, replies),
        "id",
        "first_reply_at",
        "quorum_ms",
        "state",
    )
    assert lifecycles == [("a", at(2), 3000, "OK"), ("b", None, None, "INITIAL")]


def test_transitions_are_ordered_by_offset_not_timestamp(spark):
    states = ["INITIAL", "OK", "INITIAL", "OK"]
    statuses = topic(spark, *(task("a", state, -n) for n, state in enumerate(states)))
    expected = [("INITIAL", "OK", 2, 1), ("OK", "INITIAL", 1, 1)]
    assert rows(tasks.count_state_transitions(statuses)) == expected
