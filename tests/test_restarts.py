"""Tests that streaming results are unaffected by micro-batch boundaries, crashes and restarts."""

import pytest

from millrace.plans.catalog import discover_plans
from millrace.sources.dataset import Dataset
from millrace.sources.folders import BatchFolder
from millrace.sources.topics import FolderLog
from millrace.workspace import Workspace
from tests.support import add_file, assert_same_rows, rows, run_sql, get_reference_sql

PLANS = discover_plans()
STREAMED_TABLES = {
    "word_count_stream": ["text_lines"],
    "word_count_store_query": ["text_lines"],
    "word_count_changelog_stream": ["text_lines"],
    "word_count_hourly_stream": ["text_lines"],
    "line_enrich_stream": ["text_lines"],
    "message_consume": ["text_lines"],
    "count_table_materialize": ["count_updates"],
    "tap_metrics": ["task_replies"],
    "task_state_rewrite": ["task_inputs"],
    "task_worker_service": ["task_statuses"],
    "status_rollup_stream": ["task_replies"],
    "task_list_unpack": ["task_inputs"],
    "reply_match_stream": ["rpc_requests", "rpc_replies"],
    "task_state_board_stream": ["task_statuses"],
    "task_timeout_stream": ["task_statuses", "task_replies"],
    "request_worker_service": ["rpc_requests"],
    "request_dead_letters": ["rpc_requests"],
}


@pytest.fixture
def same_workspace(monkeypatch, work):
    """Reuse one workspace so that rerunning a plan resumes from its previous state."""
    monkeypatch.setattr(Workspace, "temporary", lambda _: work)
    return work


def run_with_crash_after_each_write(run_job):
    """Inject a crash after every write and restart the job until it completes."""
    original_publish = BatchFolder.publish

    def publish_and_crash(folder, *args):
        original_publish(folder, *args)
        raise RuntimeError("staged crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchFolder, "publish", publish_and_crash)
        for crash_count in range(20):
            try:
                result = run_job()
            except Exception as error:
                if "staged crash" not in str(error):
                    raise
            else:
                assert crash_count > 0
                return result
    pytest.fail("the job writes something again at every restart")


def run_in_two_phases_with_crashes(spark, plan_name, tables, streamed_tables, data_dir):
    """Run a plan on half of each streamed table, then on the remaining rows with injected crashes."""
    for table_name, table in tables.items():
        initial_rows = table[::2] if table_name in streamed_tables else table
        add_file(data_dir / f"{table_name}.parquet", initial_rows)
    PLANS[plan_name](spark, str(data_dir))
    for table_name in streamed_tables:
        add_file(data_dir / f"{table_name}.parquet", tables[table_name][1::2])
    return run_with_crash_after_each_write(
        lambda: PLANS[plan_name](spark, str(data_dir))
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_restarts_do_not_lose_or_duplicate_records(
    spark, name, hostile_tables, tmp_path, same_workspace
):
    result = run_in_two_phases_with_crashes(
        spark, name, hostile_tables, STREAMED_TABLES[name], tmp_path
    )
    assert_same_rows(result, run_sql(get_reference_sql(PLANS[name]), tmp_path))


def test_replies_are_deduplicated_across_restarts(
    spark, hostile_tables, tmp_path, same_workspace
):
    result = run_in_two_phases_with_crashes(
        spark, "reply_once_stream", hostile_tables, ["task_replies"], tmp_path
    )
    changelog_sql = get_reference_sql(PLANS["status_changelog"])
    expected_pairs = run_sql(
        f"SELECT DISTINCT id, worker FROM ({changelog_sql})", tmp_path
    )
    assert rows(result, "id", "worker") == rows(expected_pairs)


def test_merged_status_updates_count_each_reply_exactly_once(
    spark, hostile_tables, tmp_path, same_workspace
):
    name = "status_updates_merged_by_second"
    result = run_in_two_phases_with_crashes(
        spark, name, hostile_tables, ["task_replies"], tmp_path
    )
    updates = rows(result, "id", "n_tasks")
    totals = run_sql(
        f"SELECT id, n_tasks FROM ({get_reference_sql(PLANS['status_rollup_stream'])})",
        tmp_path,
    )
    assert len(set(updates)) == len(updates) and dict(updates) == dict(rows(totals))


def test_replies_are_collected_exactly_once(
    spark, hostile_tables, tmp_path, same_workspace
):
    result = run_in_two_phases_with_crashes(
        spark, "reply_topics_collect", hostile_tables, ["rpc_replies"], tmp_path
    )
    expected_sql = "SELECT topic, partition_no, offset_no FROM rpc_replies WHERE topic LIKE 'rpc-%'"
    assert_same_rows(
        result.select("topic", "partition_no", "offset_no"),
        run_sql(expected_sql, tmp_path),
    )


def test_heavy_words_counts_each_line_exactly_once(
    spark, hostile_tables, tmp_path, same_workspace
):
    result = run_in_two_phases_with_crashes(
        spark, "heavy_words_approx", hostile_tables, ["text_lines"], tmp_path
    )
    tokens_sql = get_reference_sql(PLANS["tokenize"])
    total = run_sql(f"SELECT count(*) FROM ({tokens_sql}) WHERE word <> ''", tmp_path)
    assert set(rows(result, "n_words")) == set(rows(total))


@pytest.mark.parametrize(
    "name", ["reply_match_stream", "scatter_gather", "topic_migrate"]
)
def test_jobs_on_bounded_input_resume_after_crashes(
    spark, name, hostile_dir, monkeypatch, same_workspace
):
    original_log = Dataset.log
    monkeypatch.setattr(
        Dataset,
        "log",
        lambda dataset, table: FolderLog(
            original_log(dataset, table).path, max_batch_bytes=1
        ),
    )
    result = run_with_crash_after_each_write(
        lambda: PLANS[name](spark, str(hostile_dir))
    )
    assert_same_rows(result, run_sql(get_reference_sql(PLANS[name]), hostile_dir))
