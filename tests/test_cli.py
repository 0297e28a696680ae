"""End-to-end tests that chain CLI commands into typical user workflows."""

import pyarrow.parquet as pq
import pytest

from millrace.cli import main
from millrace.jobs.topics import inboxes, read_inbox
from millrace.schemas import (
    COMMITS_SCHEMA,
    OUTBOX_SCHEMA,
    ROSTER_SCHEMA,
    TASK_ORDERS_SCHEMA,
    WORD_LOOKUPS_SCHEMA,
)
from millrace.sources.broker import BrokerLog
from tests.support import add_file, arrow, at, assign_offsets, record, rows


@pytest.fixture
def cli(spark, tmp_path):
    """Run a command in the test's workspace and return the selected result columns."""

    def run(*args, columns=()):
        result_path = tmp_path / f"result-{len(list(tmp_path.glob('result-*')))}"
        main(
            [
                *map(str, args),
                "--root",
                str(tmp_path / "work"),
                "--save",
                str(result_path),
            ]
        )
        return (
            rows(pq.read_table(result_path, columns=list(columns))) if columns else None
        )

    return run


@pytest.fixture
def outbox(spark, tmp_path):
    base_message = {"created_at": at(0), "topic": "svc", "return_topic": "inbox"}
    messages = [
        {**base_message, "message_id": 1, "body": "hello world", "wants_reply": True},
        {**base_message, "message_id": 2, "body": "Hello again"},
    ]
    add_file(tmp_path / "outbox", arrow(messages, OUTBOX_SCHEMA))
    return tmp_path / "outbox"


@pytest.fixture
def orders(spark, tmp_path):
    order = {"order_id": 1, "ordered_at": at(0), "task_id": "t1"}
    add_file(tmp_path / "orders", arrow([order], TASK_ORDERS_SCHEMA))
    return tmp_path / "orders"


def test_existing_reader_id_resumes_and_new_reader_id_replays(cli, outbox):
    for run_id in ("first", "first", "second"):
        cli("publish", "--outbox", outbox, "--run-id", run_id)
        consumed = cli("consume", columns=["value_text"])
    assert consumed == [("Hello again",)] * 2 + [("hello world",)] * 2
    assert cli("consume", "--reader-id", "fresh", columns=["value_text"]) == consumed


def test_word_counts_propagate_to_changelog_and_store(cli, outbox):
    columns = ["kind", "word", "cnt"]
    all_counts = [("all", "again", 1), ("all", "hello", 2), ("all", "world", 1)]
    cli("publish", "--outbox", outbox, "--topic", "streams-plaintext-input")
    cli("word-count-stream", "--every-update")
    assert cli("count-table", columns=columns) == [*all_counts, ("get", "world", 1)]
    assert cli("word-count-store", "--word", "x", columns=columns) == [
        *all_counts,
        ("get", "x", None),
    ]
    assert cli("query-store", "--word", "hello", columns=columns) == [
        *all_counts,
        ("get", "hello", 2),
    ]

    cli("follow-count-table", "--store", "followed")
    assert cli("query-store", "--store", "followed", columns=columns)[:-1] == all_counts

    cli("word-count", "--texts", outbox, "--column", "topic", "--sink", "other")
    assert cli("count-table", "--source", "other", columns=columns)[:-1] == [
        ("all", "svc", 2)
    ]


def test_computes_word_statistics_for_text_topic(cli, outbox, tmp_path):
    cli("publish", "--outbox", outbox, "--topic", "streams-plaintext-input")
    assert (at(0), "hello", 2) in cli(
        "word-count-hourly", columns=["hour_start", "word", "cnt"]
    )
    assert cli("heavy-words", "--share", 0.5, columns=["word", "n_words"]) == [
        ("hello", 4)
    ]
    assert cli("estimate-vocabulary", columns=["est_distinct"]) == [(3,)]

    add_file(
        tmp_path / "asked",
        arrow([{"lookup_id": 1, "word": "hello"}], WORD_LOOKUPS_SCHEMA),
    )
    estimate_cmd = ["estimate-counts", "--lookups", tmp_path / "asked"]
    with pytest.raises(ValueError, match="there is no table"):
        cli(*estimate_cmd)
    cli(*estimate_cmd, "--source", "streams-plaintext-input")
    assert cli(*estimate_cmd, columns=["est_cnt"]) == [(2,)]


def test_restored_counts_resume_from_changelog(cli, outbox):
    cli("publish", "--outbox", outbox, "--topic", "lines")
    cli("word-count", "--texts", outbox, "--column", "body")
    cli("count-table")
    cli("restore-counts", "--source", "lines")
    merge_cmd = ["merge-counts", "--source", "streams-wordcount-output"]
    assert cli(*merge_cmd, columns=["old_cnt", "new_cnt"]) == [(1, 2), (1, 2), (2, 4)]
    rarest_words = cli(
        "enrich-lines", "--source", "lines", columns=["rarest_word", "rarest_cnt"]
    )
    assert rarest_words == [("again", 2), ("world", 2)]
    cli("import-counts", "--strict")


def test_typed_rows_round_trip_through_json_topic(cli, orders):
    schema_args = ["--key-schema", "order_id int", "--value-schema", "task_id string"]
    cli("export-json", "--table", orders, "--sink", "orders", *schema_args)
    load_cmd = [
        "load-json",
        "--source",
        "orders",
        "--schema",
        "task_id string",
        "--store",
        "loaded",
    ]
    assert cli(*load_cmd, columns=["task_id"]) == [("t1",)]


def test_cluster_requires_shared_workspace(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="--root must name a folder"):
        main(["consume"])


def test_broker_options_are_passed_to_connector(cli, outbox, monkeypatch):
    # The broker address is a placeholder; send is mocked, so nothing is sent to it.
    captured_logs = []
    monkeypatch.setattr(BrokerLog, "send", lambda log, _: captured_logs.append(log))
    broker_args = [
        "--brokers",
        "broker.invalid:1",
        "--broker-options",
        '{"kafka.acks": "all"}',
    ]
    cli("publish", "--outbox", outbox, *broker_args)
    [log] = captured_logs
    assert (log.servers, log.options) == ("broker.invalid:1", {"kafka.acks": "all"})


def test_rejects_timestamp_without_time_zone(capsys):
    with pytest.raises(SystemExit):
        main(["train-loss-model", "--until", "2025-03-10"])
    assert "needs a time zone" in capsys.readouterr().err


def test_config_precedence_is_flags_then_file_then_defaults(cli, tmp_path):
    add_file(
        tmp_path / "tasks", arrow(assign_offsets([record('{"id":"t"}'), record("{")]))
    )
    config_path = tmp_path / "job.toml"
    config_path.write_text(
        f'source = "{tmp_path}/tasks"\nstate = "Filed"\nstrict = true\n'
    )
    with pytest.raises(Exception, match="malformed record in t, partition 0, offset 1"):
        cli("rewrite-states", "--config", config_path)
    assert cli("list-tasks", columns=["id"]) == []

    record_counts = cli(
        "rewrite-states", "--config", config_path, "--no-strict", columns=["n_records"]
    )
    assert record_counts == [(1,)]
    assert cli("list-tasks", columns=["id", "state"]) == [("t", "Filed")]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("qorum = 3", "unknown setting --qorum"),
        ('quorum = "3"', "type int"),
        ("", "is required"),
    ],
)
def test_rejects_invalid_config(tmp_path, capsys, content, complaint):
    (tmp_path / "job.toml").write_text(content)
    with pytest.raises(SystemExit):
        main(["scatter-gather", "--config", str(tmp_path / "job.toml")])
    assert complaint in capsys.readouterr().err


def test_chained_task_services_converge(cli, orders, work):
    cli("submit-tasks", "--orders", orders)
    cli("watch-timeouts", "--final")
    assert rows(work.log("task-timeouts").read(), "msg_key") == [(b"t1",)]
    cli("redispatch", "--workers", "9")
    assert rows(work.log("task-retries").read(), "topic") == [("json-status_retry-9",)]
    for _ in range(2):
        cli("serve-tasks")
        cli("roll-up")
    assert cli("list-statuses", columns=["id", "state"]) == [
        ("t1", "INITIAL"),
        ("t1", "OK"),
    ]
    assert cli("status-table", columns=["id", "state"]) == [("t1", "OK")]
    assert cli("state-board", columns=["state", "n_tasks"]) == [("OK", 1)]
    cli("expire-statuses", "--retention-days", 0)
    assert (
        cli("status-table", columns=["id"])
        == cli("state-board", columns=["state"])
        == []
    )


def test_deduplicates_replies_from_restarted_workers(cli, orders, work):
    cli("submit-tasks", "--orders", orders)
    for reader_id in ("first", "restarted"):
        cli("serve-tasks", "--reader-id", reader_id)
        cli("reply-once", "--sink", "once")
    assert work.log("json-status_return").read().count() == 4
    assert work.log("once").read().count() == 2


def test_workers_and_quorum_are_configurable(cli, orders):
    args = ["--orders", orders, "--workers", "a,b,c", "--quorum", 3]
    history = cli("scatter-gather", *args, columns=["n_tasks", "state"])
    assert history == [(0, "INITIAL"), (1, "PENDING"), (2, "PENDING"), (3, "OK")]


def test_requests_are_sent_served_and_matched_to_replies(cli, outbox, work):
    cli("send-requests", "--outbox", outbox)
    cli("serve-requests", "--handler", "string:capwords")
    assert rows(work.log("replies").read(), "msg_value") == [
        (b"Hello Again",),
        (b"Hello World",),
    ]
    replies = cli(
        "match-calls", "--final", "--window-seconds", 10**10, columns=["reply_text"]
    )
    assert replies == [("Hello World",)]
    assert cli(
        "train-loss-model", "--until", "2025-03-10T00:00Z", columns=["lost"]
    ) == [(False,)]


def test_dead_letter_replay_replies_to_original_callers(cli, outbox, work):
    cli("send-requests", "--outbox", outbox)
    cli("serve-requests", "--handler", "json:loads", "--dead-letters", "parked")
    assert rows(work.log("replies").read()) == []
    assert rows(work.log("parked").read(), "topic") == [("svc_dead",)] * 2
    replay_args = ["--source", "parked", "--reader-id", "repair"]
    cli("serve-requests", "--handler", "string:capwords", *replay_args)
    assert ("inbox", b"Hello Again") in rows(
        work.log("replies").read(), "topic", "msg_value"
    )


def test_call_command_completes_request_reply_round_trip(cli, outbox):
    args = ["--outbox", outbox, "--handler", "string:capwords"]
    assert cli("call", *args, columns=["reply_text"]) == [("Hello World",)]


def test_calls_support_shared_reply_topic_and_reply_collection(cli, outbox, work):
    args = ["--outbox", outbox, "--handler", "string:capwords"]
    shared_topic_cmd = ["call", *args, "--reply-topic", "ours"]
    for _ in range(2):
        assert cli(*shared_topic_cmd, columns=["return_topic", "answered"]) == [
            ("ours", True)
        ]
    [(call_id,)] = cli("call", *args, columns=["correlation_id"])
    cli("collect-replies")
    assert rows(work.log("inbox-collected").read(), "msg_key") == [(call_id.encode(),)]


def test_list_payloads_are_unpacked_mapped_restored_and_migrated(cli, tmp_path, work):
    add_file(
        tmp_path / "in",
        arrow(assign_offsets([record("[{id: 1, worker: 1}, {id: 1, worker: 2}]")])),
    )
    cli("unpack-lists", "--source", tmp_path / "in", "--sink", "json-status_return")
    assert cli("publish-answers", "--sink", "maps", columns=["worker"]) == [
        ("1",),
        ("2",),
    ]
    assert cli("restore-roll-up", columns=["id", "state"]) == [("1", "OK")]
    add_file(tmp_path / "commits", arrow([], COMMITS_SCHEMA))
    cli(
        "migrate",
        "--source",
        "json-status",
        "--sink",
        "moved",
        "--commits",
        tmp_path / "commits",
    )
    assert rows(work.log("moved").read(), "msg_key", "offset_no") == [(b"1", 0)]


def test_typed_python_handler_processes_topic(cli, tmp_path, work):
    add_file(
        tmp_path / "in",
        arrow(assign_offsets([record('{"a":1,"b":"x"}'), record(None)])),
    )
    schema_args = ["--takes", "a int, b string", "--returns", "a int"]
    cli(
        "serve-typed",
        "--handler",
        "copy:copy",
        "--source",
        tmp_path / "in",
        *schema_args,
    )
    assert rows(work.log("replies").read(), "topic", "msg_value") == [
        ("t_return", b'{"a":1}')
    ]


def test_topic_pipeline_deduplicates_rekeys_compacts_and_fans_out(cli, tmp_path, work):
    values = ['{"id":"a","n":1}', '{"id":"a","n":2}', '{"id":"a","n":1}']
    add_file(tmp_path / "in", arrow(assign_offsets(map(record, values))))
    add_file(
        tmp_path / "roster", arrow([{"worker": "w", "enabled": True}], ROSTER_SCHEMA)
    )
    assert cli(
        "tap", "--source", tmp_path / "in", "--sink", "a", columns=["n_records"]
    ) == [(3,)]
    cli("remove-resends", "--source", "a", "--sink", "b")
    cli("rekey", "--source", "b", "--sink", "c")
    cli("compact", "--source", "c", "--sink", "d")
    cli("fan-out", "--source", "d", "--roster", tmp_path / "roster")
    delivered_df = read_inbox(inboxes(work.locate("output", "inboxes")), "w")
    assert rows(delivered_df, "msg_key", "msg_value") == [(b"a", values[1].encode())]


def test_unanswered_requests_are_retried_and_resumed_after_failure(
    cli, outbox, tmp_path
):
    cli("send-requests", "--outbox", outbox, "--partitions", 1)
    cli("route", "--outbox", outbox, "--partitions", 1)
    cli("retry-calls", "--patience-seconds", 0, "--partitions", 1)
    failing_args = ["--handler", "json:loads"]
    assert cli(
        "work-until-failure", *failing_args, columns=["n_handled", "n_waiting"]
    ) == [(0, 5)]
    add_file(tmp_path / "commits", arrow([], COMMITS_SCHEMA))
    assert (
        cli("resume", "--commits", tmp_path / "commits", columns=["topic"])
        == [("svc",)] * 5
    )
    reset_cmd = [
        "reset-offsets",
        "--commits",
        tmp_path / "commits",
        "--since",
        "2025-03-11T00:00Z",
    ]
    assert cli(*reset_cmd, columns=["n_redelivered", "n_skipped"]) == [(1, 0)]
    assert cli("resume", "--commits", tmp_path / "commits", columns=["topic"]) == [
        ("svc",)
    ]


def test_runs_plan_by_name(cli, hostile_dir):
    keys = cli(
        "run", "--plan", "count_by_key", "--data", hostile_dir, columns=["key_text"]
    )
    assert ("feed",) in keys
