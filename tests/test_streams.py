"""Tests for streaming query output across micro-batches."""

import json
import random
import time
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, isnull, raise_error, upper, when

from millrace.functions.times import MINUTE, SECOND
from millrace.jobs.tasks import submit_tasks
from millrace.operators.counts import WORD_COUNTS, decode_counts
from millrace.operators.joins import MAX_BROADCAST_SETTING
from millrace.operators.rollup import RollUp, published_statuses
from millrace.schemas import TASK_ORDERS_SCHEMA
from millrace.session import session_settings
from millrace.streaming import consumers, tasks, words
from millrace.streaming.keyed_state import prefilter_top_n
from millrace.streaming.matching import (
    OUTCOMES_SCHEMA,
    CallMatcher,
    get_latest_outcomes,
)
from millrace.streaming.reader import Reader
from millrace.streaming.tables import STATE_BOARD, maintain_state_board, watch_table
from millrace.streaming.timeouts import TimeoutMonitor, get_active_alerts
from tests.support import (
    add_file,
    answer,
    arrow,
    at,
    call,
    frame,
    assign_offsets,
    record,
    rows,
)

TRIGGER_INTERVAL = "50 milliseconds"


class TopicFileWriter:
    """Write test records to a topic folder, one file per send."""

    def __init__(self, log):
        self.log, self.sent = log, 0
        log.path.make_folder()

    def send(self, *records):
        add_file(Path(str(self.log.path)), arrow(assign_offsets(records, self.sent)))
        self.sent += len(records)

    def stream(self):
        return self.log.stream()


@pytest.fixture
def feed(work):
    return TopicFileWriter(work.log("input"))


@pytest.fixture
def other_feed(work):
    return TopicFileWriter(work.log("other-input"))


@pytest.fixture(autouse=True)
def stop_streams(spark):
    yield
    for query in spark.streams.active:
        query.stop()


@pytest.fixture
def crowded_groups(monkeypatch):
    """Use only two key groups to force collisions even with few keys."""
    monkeypatch.setattr(Reader, "key_groups", lambda _: 2, raising=False)


def task(task_id, state, second):
    return record(json.dumps({"id": task_id, "state": state}), second=second)


@pytest.mark.parametrize(
    ("job", "expected"),
    [(words.publish_word_counts, [2, 5]), (words.publish_every_count, [1, 2, 3, 4, 5])],
)
def test_published_counts_increase_with_offset(work, feed, job, expected):
    log = work.log("counts")
    for text in ("hello world Hello", "hello again hello hello"):
        feed.send(record(text))
        job(feed.stream(), log, work.reader("counter")).awaitTermination()
    updates = rows(
        decode_counts(log.read()).where("word = 'hello'"), "offset_no", "cnt"
    )
    assert [count for _, count in updates] == expected


def test_starting_stream_preserves_session_config(spark, work, feed):
    original_conf = spark.conf.getAll
    words.store_word_counts(
        feed.stream(), work.table("t", WORD_COUNTS), work.reader("r")
    )
    assert spark.conf.getAll == original_conf


def test_running_query_commits_batches_atomically(work):
    feed = TopicFileWriter(work.log("input", max_batch_bytes=1))
    table = work.table("counts", WORD_COUNTS)
    for _ in range(3):
        feed.send(record("a b"), record("b"))
    query = words.store_word_counts(
        feed.stream(), table, work.reader("r", "10 milliseconds")
    )
    snapshots = {version: rows(df) for version, df in watch_table(table, query, 0.05)}
    assert query.isActive and list(snapshots) == [0, 1, 2]
    assert snapshots == {
        version: [("a", version + 1), ("b", 2 * version + 2)] for version in snapshots
    }


def test_tracks_heavy_hitters_with_bounded_state(work, feed):
    rng = random.Random(0)
    share = 0.05
    true_counts = Counter()
    summary = work.table("summary", words.HEAVY_HITTERS)
    for hot_word in ("early", "early", "late"):
        batch = (
            [f"w{rng.randrange(300)}" for _ in range(800)]
            + [hot_word] * 160
            + ["even"] * 55
        )
        true_counts.update(batch)
        feed.send(record(" ".join(batch)))
        words.track_heavy_hitters(
            feed.stream(), summary, work.reader("r"), share
        ).awaitTermination()
        assert summary.read().count() <= 4 / share + 1
    heavy_hitters = rows(words.heavy_words(summary, share))
    assert [word for word, _, _ in heavy_hitters] == ["early", "even", "late"]
    for word, estimate, total in heavy_hitters:
        assert (
            total == true_counts.total()
            and 0 < true_counts[word] - estimate <= share / 4 * total
        )


@pytest.mark.parametrize("broadcast_limit", [0, 1 << 20])
def test_enrich_lines_with_and_without_broadcast(
    hostile_session, work, feed, broadcast_limit
):
    counts_df = frame(
        hostile_session, WORD_COUNTS.schema, ("a", 9), ("b", 2), ("c", 2), ("", 1)
    )
    feed.send(record("c a a B x"), record(" x"), record(None))
    output = work.folder("enriched", words.ENRICHED_LINES_SCHEMA)
    reader = work.reader("r")
    hostile_session.conf.set(MAX_BROADCAST_SETTING, broadcast_limit)
    words.enrich_lines(feed.stream(), counts_df, output, reader).awaitTermination()
    assert [row[2:] for row in rows(output.read())] == [
        (5, 4, "b", 2),
        (1, 0, None, None),
        (0, 0, None, None),
    ]


def test_handler_error_stops_service_and_restart_loses_no_data(work, feed):
    def serve(handler):
        consumers.serve_requests(
            feed.stream(), handler, log, work.reader("r")
        ).awaitTermination()

    def fail_on_bad_input(text):
        return when(text == "bad", raise_error("cannot handle")).otherwise(text)

    log = work.log("replies")
    feed.send(call("c1", value="one"))
    serve(fail_on_bad_input)
    feed.send(call("c2", value="two"), call("c3", "NO", value="bad"))
    with pytest.raises(Exception, match="cannot handle"):
        serve(fail_on_bad_input)
    assert rows(log.read(), "msg_value") == [(b"one",)]
    serve(upper)
    assert rows(log.read(), "msg_value") == [(b"TWO",), (b"one",)]


def test_tap_passes_records_through_and_reports_metrics(work, feed):
    feed.send(call("c", value="abc"), record(None, "key", second=5))
    log = work.log("out")
    metrics = work.folder("figures", consumers.TAP_METRICS_SCHEMA)
    query = consumers.tap(feed.stream(), log, metrics, work.reader("r"))
    query.awaitTermination()
    assert rows(log.read()) == rows(feed.log.read())
    assert rows(consumers.aggregate_tap_metrics(metrics)) == [
        (2, 1, 1, 3, at(0), at(5))
    ]
    assert query.lastProgress.observedMetrics[consumers.TAP_OBSERVATION].n_records == 2


def test_rewrite_preserves_keys_and_headers_and_drops_unknown_fields(work, feed):
    first = record('{"id":"t2","extra":1,"action":null}', "k", headers=[("h", "v")])
    feed.send(first, record("{}"), record("null"), record('{"id":'))
    log, rejects = work.log("out"), work.rejects("r")
    metrics = work.folder("figures", consumers.TAP_METRICS_SCHEMA)
    tasks.rewrite_states(
        feed.stream(), log, metrics, rejects, work.reader("r")
    ).awaitTermination()
    assert rows(
        log.read(), "offset_no", "topic", "msg_key", "msg_value", "headers"
    ) == [
        (0, "json-output", b"k", b'{"id":"t2","state":"Changed"}', first["headers"]),
        (1, "json-output", None, b'{"state":"Changed"}', None),
        (2, "json-output", None, None, None),
    ]
    assert rows(rejects.read(), "offset_no", "msg_value") == [(3, b'{"id":')]


def test_running_workers_and_roll_up_complete_task(spark, work):
    statuses = TopicFileWriter(work.log("statuses")).log
    replies = TopicFileWriter(work.log("replies")).log
    job_args = {
        name: (work.rejects(name), work.reader(name, "50 milliseconds"))
        for name in "ab"
    }
    worker_query = tasks.serve_tasks(statuses.stream(), replies, *job_args["a"])
    rollup_query = tasks.roll_up(replies.stream(), RollUp(), statuses, *job_args["b"])
    submit_tasks(
        frame(spark, TASK_ORDERS_SCHEMA, (1, at(0), "t1", None)), statuses, "run"
    )
    for query in (worker_query, rollup_query) * 2:
        query.processAllAvailable()
    history = rows(published_statuses(statuses.read()), "offset_no", "state", "n_tasks")
    assert [row[1:] for row in history] == [("INITIAL", 0), ("OK", 2)]


def test_publish_every_count_reads_input_once(work, feed):
    feed.send(*[record("a b")] * 5)
    query = words.publish_every_count(
        feed.stream(), work.log("counts"), work.reader("r")
    )
    query.awaitTermination()
    assert query.lastProgress.numInputRows == 5


def test_roll_up_updates_are_monotonic_with_late_records(work, feed):
    log = work.log("statuses")
    rejects = work.rejects("r")
    within_one_second = [30 + n / 100 for n in range(70)]
    for seconds in ([10, 20], [5], [1, 1.5, *within_one_second]):
        feed.send(*(task("t", str(second), second) for second in seconds), record("{"))
        query = tasks.roll_up(
            feed.stream(), RollUp.every(SECOND), log, rejects, work.reader("r")
        )
        query.awaitTermination()
    updates = rows(
        published_statuses(log.read()), "offset_no", "state", "n_tasks", "tasks.state"
    )
    assert [row[1:3] for row in updates] == [
        ("PENDING", 1),
        *(("OK", n) for n in (2, 3, 5, 75)),
    ]
    assert updates[3][3] == ["1", "1.5", "5", "10", "20"]
    assert rows(rejects.read(), "offset_no") == [(2,), (4,), (77,)]


def test_strict_roll_up_fails_on_malformed_record_before_publishing(work, feed):
    feed.send(task("t", "OK", 0), record("{"))
    log = TopicFileWriter(work.log("statuses")).log
    rejects = work.rejects("r", strict=True)
    with pytest.raises(Exception, match="malformed record in t, partition 0, offset 1"):
        tasks.roll_up(
            feed.stream(), RollUp(), log, rejects, work.reader("r")
        ).awaitTermination()
    assert rows(log.read()) == []


@pytest.mark.parametrize("job", ["roll-up", "board"])
def test_batch_updates_state_only_for_affected_keys(work, feed, job, written_plans):
    def run_query():
        if job == "board":
            query = maintain_state_board(
                feed.stream(), work.table("b", STATE_BOARD), work.reader("r")
            )
        else:
            job_args = work.log("out"), work.rejects("r"), work.reader("r")
            query = tasks.roll_up(feed.stream(), RollUp(), *job_args)
        query.awaitTermination()
        [state] = query.lastProgress.stateOperators
        return state.numRowsUpdated, state.numRowsTotal

    feed.send(
        *(task(f"t{n}", "OK", 0) | {"msg_key": f"t{n}".encode()} for n in range(200))
    )
    assert run_query() == (200, 200)
    feed.send(task("t7", "FAILED", 1) | {"msg_key": b"t7"})
    assert run_query() == (1, 200)
    assert "readers" not in "".join(written_plans)


def test_state_board_distinguishes_keys_in_group_without_pandas(
    work, feed, crowded_groups
):
    board = work.table("b", STATE_BOARD)

    def update_board(*statuses):
        feed.send(*(record(value) | {"msg_key": key} for key, value in statuses))
        query = maintain_state_board(feed.stream(), board, work.reader("r"))
        query.awaitTermination()
        return rows(board.read()), query.lastProgress.stateOperators[0].operatorName

    # These edge-case keys and malformed values are synthetic test data.
    keys = [b"", b"a", b"A", b"\xff", b"\xfe", None]
    assert update_board(*((key, "{state: 'NEW'}") for key in keys * 2))[0] == [
        ("NEW", 5)
    ]
    changes = [
        (b"", ""),
        (b"a", "{"),
        (b"A", "{}"),
        (b"\xff", "{state: 'OK'}"),
        (b"new", None),
    ]
    assert set(update_board(*changes)[0]) == {("NEW", 2), ("OK", 1), (None, 1)}
    counts, operator = update_board(
        (b"", "{state: 'OK'}"), (b"A", "null"), (b"\xff", "{state: 'OK'}")
    )
    assert counts == [("NEW", 2), ("OK", 2)]
    assert "Pandas" not in operator


def test_prefilter_keeps_top_n_per_key_within_each_partition(spark):
    events_df = spark.range(1000, numPartitions=2).select(
        (col("id") % 10 > 0).alias("busy"), "id"
    )
    assert rows(prefilter_top_n(events_df, ["busy"], ["id"], 2, descending=True)) == [
        *((False, n) for n in (480, 490, 980, 990)),
        *((True, n) for n in (498, 499, 998, 999)),
    ]


def test_unpack_lists_preserves_key_headers_and_order(work, feed):
    first = record("[{id: 'a'}, null, {id: 'b', x: 1}]", "k", headers=[("h", "v")])
    feed.send(first, record("[{}, 7]"))
    log = work.log("out")
    rejects = work.rejects("r")
    reader = work.reader("r")
    schema = "array<struct<id: string>>"
    tasks.unpack_lists(
        feed.stream(), schema, log, rejects, reader, "out"
    ).awaitTermination()
    output_rows = rows(log.read(), "offset_no", "msg_value", "msg_key", "headers")
    assert [row[1:] for row in output_rows] == [
        (value, b"k", first["headers"]) for value in (b'{"id":"a"}', b'{"id":"b"}')
    ]
    assert rows(rejects.read(), "msg_value") == [(b"[{}, 7]",)]


def test_pattern_subscription_discovers_new_topics(work, feed):
    log = work.log("collected")
    feed.send(answer("c", topic="x-own-1"))
    query = consumers.collect_replies(
        feed.log.stream("own-.*"), log, work.reader("r", TRIGGER_INTERVAL)
    )
    feed.send(answer("c", topic="own-2"), answer("d", topic="Own-3"))
    query.processAllAvailable()
    output_rows = rows(log.read(), "topic", "msg_key", "headers")
    assert output_rows == [("inbox-collected", b"c", answer("c")["headers"])]


def test_late_records_update_and_retract_alerts(work, feed, other_feed):
    log = work.log("alerts")
    monitor = TimeoutMonitor(patience=timedelta(0))

    def run_monitor():
        monitor.start(
            feed.stream(), other_feed.stream(), log, work.reader("r")
        ).awaitTermination()
        return rows(get_active_alerts(log.read()), "id", "n_in_time")

    feed.send(task("a", "INITIAL", 0), task("b", "INITIAL", 59))
    other_feed.send(task("a", "OK", 60), task("a", "OK", 60.001))
    assert run_monitor() == [("a", 1), ("b", 0)]
    other_feed.send(task("a", "FAILED", -5), task("b", "OK", 200))
    assert run_monitor() == [("b", 0)]
    assert rows(log.read().select("msg_key", isnull("msg_value"))) == [
        (b"a", False),
        (b"a", True),
        (b"b", False),
    ]


def test_alert_timer_uses_processing_time_not_event_time():
    monitor = TimeoutMonitor()
    submitted = {"id": "t", "is_reply": False, "sent": 0}
    pending = monitor.step(
        None, [submitted, submitted | {"is_reply": True, "sent": 10**18}], 1_000
    )
    assert (pending.emitted, pending.wake_at_ms) == ((), 121_000)
    expired = monitor.step(pending.state, [], 121_000)
    assert expired.emitted == [{"id": "t", "alert": {"submitted": 0, "n_in_time": 0}}]


def test_monitor_keeps_one_state_row_per_task_without_pandas(work, feed, other_feed):
    log = work.log("alerts")
    monitor = TimeoutMonitor(patience=timedelta(0))

    def run_monitor():
        query = monitor.start(feed.stream(), other_feed.stream(), log, work.reader("r"))
        query.awaitTermination()
        [state] = query.lastProgress.stateOperators
        assert "Pandas" not in state.operatorName
        return state.numRowsUpdated, state.numRowsTotal

    feed.send(*(task(f"t{n}", "INITIAL", 0) for n in range(200)))
    assert run_monitor() == (200, 200)
    other_feed.send(task("t7", "OK", 1))
    assert run_monitor() == (1, 200)


def test_key_group_count_is_fixed_by_initial_shuffle_partitions(spark, work):
    def get_group_count(reader_id, num_partitions):
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return work.reader(reader_id).key_groups()

    initial = get_group_count("r", 3)
    assert (get_group_count("r", 30), get_group_count("other", 30)) == (
        initial,
        10 * initial,
    )


def test_edge_case_records_do_not_affect_other_tasks(
    work, feed, other_feed, crowded_groups
):
    log = work.log("alerts")
    monitor = TimeoutMonitor(patience=timedelta(0))
    ids = ["", "null", "a", "A", 'q"\\', "é😀", "resent", "busy"]
    # These invalid values are synthetic test data.
    invalid = [task(None, "INITIAL", 0), *map(record, (None, "", "null", "{", "[]"))]
    feed.send(*invalid, *(task(task_id, "INITIAL", 0) for task_id in ids * 2))
    late_replies = [task("busy", "OK", 60 + n) for n in range(300)]
    other_feed.send(
        *invalid, *late_replies, *[task("resent", "OK", 1)] * 2, task("a", None, 1)
    )
    monitor.start(
        feed.stream(), other_feed.stream(), log, work.reader("r")
    ).awaitTermination()
    expected = sorted(
        (task_id, int(task_id in ("a", "busy")))
        for task_id in ids
        if task_id != "resent"
    )
    assert rows(get_active_alerts(log.read()), "id", "n_in_time") == expected
    assert log.read().count() == len(expected)


def test_per_task_timers_survive_restart(work, feed, other_feed, crowded_groups):
    log = work.log("alerts")

    def start_monitor(timeout, interval=None):
        monitor = TimeoutMonitor(patience=timeout)
        reader = work.reader("r", interval)
        return monitor.start(feed.stream(), other_feed.stream(), log, reader)

    for prefix, timeout in (("later", 60 * MINUTE), ("soon", SECOND)):
        feed.send(*(task(f"{prefix}{n}", "INITIAL", 0) for n in range(10)))
        start_monitor(timeout).awaitTermination()
    assert log.read().isEmpty()
    other_feed.send(
        *(task(task_id, "OK", 1) for task_id in ("soon0", "soon0", "soon1", "later0"))
    )
    query = start_monitor(SECOND, TRIGGER_INTERVAL)
    deadline = time.monotonic() + 120
    while log.read().isEmpty() and time.monotonic() < deadline:
        query.awaitTermination(1)
    feed.send(task("last", "INITIAL", 0))
    while log.read().count() < 10 and time.monotonic() < deadline:
        query.awaitTermination(1)
    expected = [("last", 0), ("soon1", 1), *((f"soon{n}", 0) for n in range(2, 10))]
    assert rows(get_active_alerts(log.read()), "id", "n_in_time") == expected
    assert log.read().count() == len(expected)


def test_outcome_is_revised_only_when_late_reply_changes_it(work, feed, other_feed):
    matcher = CallMatcher(patience=timedelta(0), spread=3)
    folder = work.folder("out", OUTCOMES_SCHEMA)

    def run_matcher():
        reader = work.reader("r")
        matcher.start(
            feed.stream(), other_feed.stream(), folder, reader
        ).awaitTermination()
        return rows(
            folder.read(), "correlation_id", "revision", "outcome", "reply_text"
        )

    feed.send(call("a"), call("b"), call("c"))
    other_feed.send(
        answer("a", "1", second=60), answer("b", second=60.001), answer("c", "2")
    )
    initial = [
        ("a", 0, "answered", "1"),
        ("b", 0, "timed_out", None),
        ("c", 0, "answered", "2"),
    ]
    assert run_matcher() == initial
    other_feed.send(
        answer("a", "3", second=-60), answer("b", "4", second=5), answer("c", second=1)
    )
    assert run_matcher() == sorted(
        [*initial, ("a", 1, "answered", "3"), ("b", 1, "answered", "4")]
    )
    assert rows(get_latest_outcomes(folder.read()), "reply_text") == [
        ("2",),
        ("3",),
        ("4",),
    ]


def test_pending_calls_survive_far_future_event_time_and_restart(
    work, feed, other_feed
):
    folder = work.folder("out", OUTCOMES_SCHEMA)
    reader = work.reader("r")

    def run_matcher():
        matcher = CallMatcher(patience=60 * MINUTE)
        matcher.start(
            feed.stream(), other_feed.stream(), folder, reader
        ).awaitTermination()
        return rows(folder.read(), "correlation_id", "outcome")

    feed.send(call("future", second=10**9), call("a"))
    other_feed.send(answer("future", second=10**9))
    assert run_matcher() == [("future", "answered")]
    feed.send(call("b"))
    other_feed.send(answer("a", second=5))
    assert run_matcher() == [("a", "answered"), ("future", "answered")]


def test_running_matcher_times_out_calls_without_new_input(work, feed, other_feed):
    folder = work.folder("out", OUTCOMES_SCHEMA)
    matcher = CallMatcher(patience=SECOND)
    feed.send(call("a"))
    query = matcher.start(
        feed.stream(), other_feed.stream(), folder, work.reader("r", TRIGGER_INTERVAL)
    )
    deadline = time.monotonic() + 120
    while folder.read().isEmpty() and time.monotonic() < deadline:
        query.awaitTermination(1)
    assert rows(folder.read(), "correlation_id", "outcome") == [("a", "timed_out")]


def test_calls_in_same_period_share_bounded_state_store_keys(work, feed, other_feed):
    folder = work.folder("out", OUTCOMES_SCHEMA)
    matcher = CallMatcher(patience=timedelta(0))
    ids = [f"{n:03}" for n in range(400)]
    feed.send(*map(call, ids))
    other_feed.send(
        *(answer(call_id, call_id) for call_id in ids[1:]),
        answer(ids[0], topic="elsewhere"),
    )
    query = matcher.start(feed.stream(), other_feed.stream(), folder, work.reader("r"))
    query.awaitTermination()
    expected = [(ids[0], None), *((call_id, call_id) for call_id in ids[1:])]
    assert rows(folder.read(), "correlation_id", "reply_text") == expected
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 32


def test_routes_sharing_state_key_time_out_independently():
    def make_events(call_id):
        route = {
            "correlation_id": call_id,
            "return_topic": "inbox",
            "is_call": True,
            "sent": 0,
        }
        return [route | {"topic": "svc", "partition_no": 0, "offset_no": ord(call_id)}]

    matcher = CallMatcher(patience=SECOND)
    state = None
    results = []
    for events, now_ms in [
        (make_events("a"), 0),
        (make_events("b"), 500),
        (make_events("c"), 1200),
        ([], 2200),
    ]:
        step = matcher.step_routes(state, events, now_ms)
        state = json.loads(json.dumps(step.state))
        results.append(
            ([row["correlation_id"] for row in step.emitted], step.wake_at_ms)
        )
    assert results == [([], 1000), ([], 1000), (["a"], 1500), (["b", "c"], None)]
