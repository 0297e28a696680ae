"""Tests for the scans and shuffles in each job's physical plans."""

import re

import pytest

from millrace.plans.catalog import discover_plans
from millrace.session import session_settings
from tests.support import physical_plan

PLANS = discover_plans()
SHUFFLE_EXCHANGE_PATTERN = re.compile(
    "Exchange (?:hashpartitioning|rangepartitioning|RoundRobinPartitioning)"
)


@pytest.fixture
def run(spark, hostile_dir):
    """Yield a plan runner with auto-broadcast disabled, since full-scale data would not trigger it."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda name: PLANS[name](spark, str(hostile_dir))


@pytest.mark.parametrize(
    "name",
    [
        "count_topic_import",
        "message_consume",
        "request_worker_service",
        "task_state_rewrite",
        "task_worker_service",
        "tokenize",
        "typed_handler_apply",
        "worker_fanout",
    ],
)
def test_per_record_jobs_do_not_shuffle(run, written_plans, name):
    result_plan = physical_plan(run(name))
    assert (
        SHUFFLE_EXCHANGE_PATTERN.findall("".join([*written_plans, result_plan])) == []
    )


def test_resume_uses_broadcast_join_without_shuffle(run, written_plans):
    run("topic_resume")
    [read_plan] = [plan for plan in written_plans if "msg_value" in plan]
    assert "BroadcastHashJoin" in read_plan and not SHUFFLE_EXCHANGE_PATTERN.search(
        read_plan
    )


@pytest.mark.parametrize("name", ["changelog_compaction", "count_table_query"])
def test_changelog_is_partially_aggregated_before_single_shuffle(
    run, written_plans, name
):
    run(name)
    _, before_shuffle = SHUFFLE_EXCHANGE_PATTERN.split(written_plans[-1])
    assert "partial_max" in before_shuffle


@pytest.mark.parametrize("name", ["header_last", "reply_audit", "consumer_lag"])
def test_metadata_reports_prune_payload_column(run, written_plans, name):
    result_plan = physical_plan(run(name))
    assert "msg_value" not in "".join([*written_plans, result_plan])


def test_status_compaction_parses_json_only_in_cached_relation(run, written_plans):
    run("task_current_status")
    assert len(written_plans) == 2
    assert not any(
        "from_json" in plan.partition("InMemoryRelation")[0] for plan in written_plans
    )


def test_scatter_gather_writes_only_three_topic_batches(run, written_plans):
    run("scatter_gather")
    assert len(written_plans) == 3
