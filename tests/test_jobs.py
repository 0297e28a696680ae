"""Tests for the tables and topics that batch jobs write, in addition to the rows they return."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, size, upper

from millrace.functions.headers import correlation_id
from millrace.jobs import counts, messages, sketches, takeover, tasks, topics, typed
from millrace.jobs.migration import MIGRATED_COMMITS, migrate_topics
from millrace.jobs.retries import retry_calls
from millrace.operators.counts import COMPACTED_COUNTS, current_counts, drop_tombstones
from millrace.operators.handlers import (
    python_try_handler,
    python_handler,
    handle_text_requests,
)
from millrace.operators.rollup import RollUp, collect_replies
from millrace.operators.tasks import read_replies
from millrace.reports.tasks import reconcile_statuses
from millrace.schemas import (
    COMMITS_SCHEMA,
    OUTBOX_SCHEMA,
    ROSTER_SCHEMA,
    TASK_SCHEMA,
    TASK_ORDERS_SCHEMA,
)
from millrace.sources.rejects import BadRecordError
from tests.support import (
    answer,
    at,
    call,
    count_bytes,
    frame,
    physical_plan,
    record,
    rows,
    topic,
)


def change(word, count, **record_kwargs):
    return record(None if count is None else count_bytes(count), word, **record_kwargs)


def header(name, value):
    return {"hdr_key": name, "hdr_value": value.encode()}


def create_worker_replies(spark, *seconds, task="t"):
    """Create one reply per timestamp in `seconds`, using the timestamp as the worker ID."""
    records = [
        record(json.dumps({"id": task, "worker": s}), second=s, offset=s)
        for s in seconds
    ]
    return read_replies(topic(spark, *records), "action", "state", "worker")


def test_messages_without_topic_are_quarantined_once(spark, work):
    invalid_row = (1, at(0), None, None, "x", None, False)
    outbox = frame(
        spark,
        OUTBOX_SCHEMA,
        invalid_row,
        invalid_row,
        (2, at(0), "svc", "key", "", None, None),
    )
    messages.send_requests(outbox, work.log("requests"), work.unsendable())
    assert rows(work.unsendable().read()) == [invalid_row]
    sent = rows(work.log("requests").read(), "topic", "msg_key", "msg_value", "headers")
    assert sent == [("svc", None, b"", [header("return_topic", "NO")])]


def test_correlation_id_is_deterministic_per_run_token(spark, work):
    outbox = frame(spark, OUTBOX_SCHEMA, (1, at(0), "svc", None, "x", None, True))

    def send_and_get_ids(log_name, run_token):
        sent = messages.send_calls(
            outbox, work.log(log_name), work.unsendable(), run_token
        )
        return rows(sent.select(correlation_id()))

    assert (
        send_and_get_ids("a", "run")
        == send_and_get_ids("b", "run")
        != send_and_get_ids("c", "another run")
    )


def test_reply_has_null_key_and_only_correlation_id_header(spark):
    headers = [("correlation_id", "c1"), ("return_topic", "r"), ("other", "z")]
    requests = topic(
        spark,
        record("x", "key", headers=headers),
        record("", headers=[("return_topic", "no")]),
        record(None, headers=headers),
        record("unwanted", headers=[("return_topic", "NO")]),
    )
    assert rows(
        handle_text_requests(requests, upper),
        "topic",
        "msg_key",
        "msg_value",
        "headers",
    ) == [
        ("no", None, b"", []),
        ("r", None, b"X", [header("correlation_id", "c1")]),
    ]


def test_handler_runs_once_per_request_even_if_no_reply_is_requested(
    spark, work, tmp_path
):
    call_log_path = str(tmp_path / "journal")

    def logging_handler(text):
        with open(call_log_path, "a") as file:
            file.write(text)
        return text

    requests = topic(
        spark, call("c", value="a"), call("c", "NO", value="b"), record("c")
    )
    work.log("replies").append(
        handle_text_requests(requests, python_handler(logging_handler))
    )
    assert sorted(Path(call_log_path).read_text()) == ["a", "b", "c"]


def test_typed_handler_error_publishes_nothing(spark, work):
    handler = python_handler(lambda payload: {"n": 1 // payload["n"]}, "n int")
    log = work.log("results")
    with pytest.raises(Exception, match="ZeroDivisionError"):
        records = topic(spark, record('{"n":1}'), record('{"n":0}'))
        typed.apply_typed_handler(records, handler, "n int", "n int", log)
    assert rows(log.read()) == []


def test_worker_stops_at_failure_and_resumes_from_committed_offset(spark, work):
    failing_partition = [call("c", value=value) for value in ("1", "2", "oops", "4")]
    requests = topic(spark, *failing_partition, call("c", value="5", partition=1))
    replies = work.log("replies")
    commits = work.folder("commits", COMMITS_SCHEMA)
    int_handler = python_try_handler(lambda text: str(int(text)))
    report = takeover.work_until_failure(requests, int_handler, replies, commits)
    assert rows(report) == [("svc", 0, 2, 2, 2, 2, 2), ("svc", 1, 1, 1, None, 5, 0)]
    assert rows(replies.read(), "msg_value") == [(b"1",), (b"2",), (b"5",)]
    assert rows(commits.read(), "group_name", "next_offset") == [
        ("svc_group", 2),
        ("svc_group", 5),
    ]

    takeover.work_until_failure(requests, python_try_handler(str), replies, commits)
    assert rows(replies.read(), "msg_value") == [
        (b"1",),
        (b"2",),
        (b"4",),
        (b"5",),
        (b"oops",),
    ]


def test_second_resume_does_not_reread_records(spark, work):
    records = topic(spark, *(record(text, topic="svc") for text in "abc"))
    future_timestamp = at(10**10)
    commits = frame(spark, COMMITS_SCHEMA, ("svc_group", "svc", 0, 1, future_timestamp))
    sinks = work.folder("resumed", takeover.RESUMED_SCHEMA), work.folder(
        "commits", COMMITS_SCHEMA
    )
    assert rows(takeover.resume(records, commits, *sinks), "value_text") == [
        ("b",),
        ("c",),
    ]
    assert rows(takeover.resume(records, commits, *sinks)) == []


def test_retry_resends_latest_attempt(spark, work):
    attempts = [
        call("c", value="first"),
        call("c", value="last", second=1),
        call("answered"),
    ]
    requests = topic(spark, *attempts, call("too new", second=301))
    retry_calls(requests, topic(spark, answer("answered", None)), work.log("retries"))
    retried = rows(work.log("retries").read(), "topic", "msg_value", "headers")
    assert retried == [("svc", b"last", attempts[1]["headers"])]


def test_invalid_counts_are_quarantined_with_raw_bytes(spark, work):
    updates = [
        ("a", 5),
        ("b", 1),
        ("a", 3),
        ("b", None),
        ("c", None),
        ("c", 7),
        (None, 9),
    ]
    changelog = topic(
        spark, *(change(*update) for update in updates), record(b"123", "a")
    )
    table = work.table("counts", COMPACTED_COUNTS)
    rejects = work.rejects("counts")
    counts.rebuild_count_table(topic(spark, change("gone", 1)), table, rejects)
    counts.rebuild_count_table(changelog, table, rejects)
    assert rows(drop_tombstones(table.read()), "word", "cnt") == [("a", 3), ("c", 7)]
    assert rows(rejects.read(), "offset_no", "verdict", "msg_value") == [
        (6, "no_key", count_bytes(9)),
        (7, "bad_length", b"123"),
    ]


def test_merge_respects_existing_tombstones_and_is_idempotent(spark, work):
    table = work.table("counts", COMPACTED_COUNTS)
    counts.merge_counts(
        topic(spark, change("a", None, offset=9), change("b", 1)), table
    )
    late_batch = topic(spark, change("a", 5, offset=8), change("b", 2, offset=10))
    assert rows(counts.merge_counts(late_batch, table)) == [("b", 1, 2, "updated")]
    assert rows(counts.merge_counts(late_batch, table)) == [("b", 2, 2, "unchanged")]


def test_restore_appends_changed_counts_after_existing_changelog(spark, work):
    changelog = topic(
        spark, change("idle", 4), change("busy", 1), change("full", 2**63 - 1)
    )
    log = work.log("counts", follows=changelog)
    table = work.table("t", counts.RESTORED_COUNTS)
    counts.restore_counts(changelog, topic(spark, record("busy new full")), table, log)
    assert rows(log.read(), "msg_key") == [(b"busy",), (b"new",)]
    latest_counts = dict(rows(current_counts(changelog.union(log.read()))))
    assert latest_counts == {"idle": 4, "busy": 2, "new": 1, "full": 2**63 - 1}


def test_load_json_quarantines_malformed_records_or_raises_in_strict_mode(spark, work):
    records = topic(spark, record('{"id":"t"}'), record("null"), record("[]"))
    table = work.table("tasks", typed.typed_table_spec(TASK_SCHEMA))
    with pytest.raises(BadRecordError, match="offset 2"):
        typed.load_json(records, TASK_SCHEMA, table, work.rejects("tasks", strict=True))
    assert not table.exists()
    typed.load_json(records, TASK_SCHEMA, table, work.rejects("tasks"))
    assert rows(table.read()) == [(0, 0, "t", None, None, None)]
    assert rows(work.rejects("tasks").read(), "offset_no", "msg_value") == [(2, b"[]")]


@pytest.mark.parametrize(
    ("job", "kept"), [(topics.compact, [2, 3]), (topics.remove_resends, [0, 2, 3, 4])]
)
def test_compaction_and_deduplication_preserve_retained_records_and_are_idempotent(
    spark, work, job, kept
):
    records = topic(
        spark,
        record("x", "a", headers=None),
        record("x", "a", headers=[]),
        record(None, "a", headers=[("h", None)]),
        record(b"\xff", "a", partition=1),
        record("no key"),
    )
    job(records, work.log("once"))
    job(work.log("once").read(), work.log("twice"))
    expected = rows(records.filter(col("offset_no").isin(kept)))
    assert rows(work.log("once").read()) == rows(work.log("twice").read()) == expected


def test_rekey_preserves_value_timestamp_and_headers(spark, work):
    original = record("{id: 7, x: 1}", second=5, headers=[("h", "v")])
    topics.rekey(topic(spark, original, record("{}")), work.log("keyed"), "keyed")
    assert rows(
        work.log("keyed").read(), "topic", "msg_key", "msg_value", "ts", "headers"
    ) == [("keyed", b"7", original["msg_value"], at(5), original["headers"])]


def test_each_worker_reads_only_its_own_inbox_partition(spark, work):
    records = topic(spark, call("c"), record())
    roster = frame(
        spark, ROSTER_SCHEMA, ("1", True), ("2", True), ("3", True), ("off", False)
    )
    inboxes = topics.inboxes(work.locate("output", "inboxes"))
    topics.deliver_to_workers(records, roster, inboxes)
    assert all(
        rows(topics.read_inbox(inboxes, worker)) == rows(records) for worker in "123"
    )
    assert rows(topics.read_inbox(inboxes, "off")) == []
    assert "PartitionFilters: [isnotnull(inbox" in physical_plan(
        topics.read_inbox(inboxes, "1")
    )


def test_submitted_and_redispatched_statuses_have_same_key_and_value(spark, work):
    statuses = work.log("statuses")
    retries = work.log("retries")
    tasks.submit_tasks(
        frame(spark, TASK_ORDERS_SCHEMA, (1, at(0), "t1", None)), statuses, "run"
    )
    tasks.redispatch(
        statuses.read(), topic(spark, record('{"id":"t1","worker":1}')), retries
    )
    expected = (b"t1", b'{"id":"t1","action":"TEST","state":"INITIAL","tasks":[]}')
    columns = ("topic", "msg_key", "msg_value")
    assert rows(statuses.read(), *columns) == [("json-status", *expected)]
    assert rows(retries.read(), *columns) == [("json-status_retry-2", *expected)]


def test_expiry_tombstones_only_completed_idle_tasks_and_is_idempotent(spark, work):
    week = 7 * 86_400
    history = [
        ("done", "OK", 0),
        ("open", "PENDING", 0),
        ("recent", "OK", 1),
        ("new", "OK", week),
    ]
    statuses = topic(
        spark, *(record(f"{{state: '{s}'}}", key, second=t) for key, s, t in history)
    )
    log = work.log("statuses", follows=statuses)
    tasks.expire_statuses(statuses, log)
    tasks.expire_statuses(statuses.union(log.read()), log)
    assert rows(log.read(), "msg_key", "msg_value") == [(b"done", None)]


def test_compaction_removes_all_expired_statuses(spark, work):
    completed = [
        record("{state: 'OK'}", f"k{n % 9}", partition=20 + n % 4) for n in range(12)
    ]
    statuses = topic(
        spark, *completed, record("{", "k0", partition=7), record(second=10**6)
    )
    log = work.log("statuses", follows=statuses)
    tasks.expire_statuses(statuses, log)
    topics.compact(log.history(), work.log("compacted"))
    assert set(rows(work.log("compacted").read(), "msg_value")) == {(None,)}
    key_columns = ("msg_key", "partition_no")
    assert set(rows(log.history(), *key_columns)) == set(rows(statuses, *key_columns))


def test_status_is_published_as_one_record_with_all_replies(spark, work):
    written = RollUp().publish(
        collect_replies(create_worker_replies(spark, 2, 1)), work.log("s")
    )
    value = b'{"id":"t","state":"OK","tasks":[{"id":"t","worker":"1"},{"id":"t","worker":"2"}]}'
    assert rows(written, "msg_key", "msg_value", "headers") == [(b"t", value, None)]


@pytest.mark.parametrize(
    ("rollup", "n"), [(RollUp(), 10_001), (RollUp.every_reply(), 70)]
)
def test_long_reply_list_is_not_truncated_for_any_reader(
    hostile_session, work, rollup, n
):
    records = [record(json.dumps({"id": "t", "worker": s}), second=s) for s in range(n)]
    replies = topic(hostile_session, *records).repartition(3)
    log = work.log("statuses")
    rollup.publish(
        collect_replies(read_replies(replies, "action", "state", "worker")), log
    )
    reply_lists = [
        json.loads(value)["tasks"]
        for _, value in rows(log.read(), "offset_no", "msg_value")
    ]
    all_replies = [{"id": "t", "worker": str(s)} for s in range(n)]
    assert reply_lists == [
        all_replies[:length] for length in range(1 if rollup.merges else n, n + 1)
    ]

    table = work.table("t", tasks.CURRENT_STATUSES)
    compacted = work.log("compacted")
    topics.compact(log.read(), compacted)
    tasks.compact_statuses(compacted.read(), table, work.rejects("r", strict=True))
    assert rows(table.read().select(size("tasks"))) == [(n,)]
    assert "differs" not in rows(reconcile_statuses(log.read(), replies))[0]


def test_oversized_status_raises_error_with_task_id(spark, work):
    with pytest.raises(Exception, match="task huge is too large"):
        grouped_replies = collect_replies(
            create_worker_replies(spark, *range(9), task="huge")
        )
        RollUp(max_status_bytes=200).publish(grouped_replies, work.log("s"))


def test_scatter_gather_accumulates_replies_across_runs(spark, work):
    statuses = work.log("statuses")
    replies = work.log("replies")
    for run_token, task_ids in (("first", "ab"), ("second", "a")):
        orders = frame(
            spark,
            TASK_ORDERS_SCHEMA,
            *((ord(task_id), at(0), task_id, None) for task_id in task_ids),
        )
        tasks.scatter_gather(orders, statuses, replies, run_token)
    history = rows(statuses.read(), "msg_key", "offset_no", "msg_value")
    assert [len(json.loads(value)["tasks"]) for *_, value in history] == [
        0,
        1,
        2,
        0,
        3,
        4,
        0,
        1,
        2,
    ]


def test_restored_rollup_publishes_only_tasks_with_new_replies(spark, work):
    format_status = '{{"id":"{}","state":"PENDING","tasks":[{}]}}'.format
    statuses = topic(
        spark,
        record(
            format_status("grown", '{"worker":"1"},null'),
            "grown",
            partition=21,
            second=5,
        ),
        record(format_status("idle", "{}"), "idle", second=5),
    )
    reply_times = [("grown", 5), ("grown", 6), ("idle", 5)]
    replies = topic(
        spark,
        *(record(f"{{id: '{t}', worker: {s}}}", second=s) for t, s in reply_times),
    )
    table = work.table("t", tasks.RESTORED_ROLLUPS)
    log = work.log("s", follows=statuses)
    tasks.restore_rollups(statuses, replies, table, log)
    assert rows(table.read(), "id", "n_restored", "n_added") == [
        ("grown", 2, 1),
        ("idle", 1, 0),
    ]
    value = b'{"id":"grown","state":"OK","tasks":[{"worker":"1"},null,{"id":"grown","worker":"6"}]}'
    assert rows(log.read(), "msg_key", "partition_no", "msg_value") == [
        (b"grown", 21, value)
    ]
    tasks.restore_rollups(log.history(), replies, table, log)
    assert log.read().count() == 1


def test_answer_map_preserves_worker_names_and_null_states(spark, work):
    payloads = [
        {"worker": 'a"', "state": "OK"},
        {"worker": ""},
        {"worker": 'a"', "state": "X"},
        {},
    ]
    replies = topic(
        spark, *(record(json.dumps({"id": "t"} | fields)) for fields in payloads)
    )
    tasks.publish_answer_maps(replies, work.log("maps"), "maps")
    assert rows(work.log("maps").read(), "msg_value") == [
        (b'{"":[null],"a\\"":["OK","X"]}',)
    ]


def test_migration_preserves_records_and_consumer_group_backlog(spark, work):
    source_records = [
        call("c", value=text, offset=offset)
        for text, offset in zip("abc", (5, 9, 2**40))
    ]
    group_offsets = [("early", 5), ("between", 7), ("past", 2**41)]
    commits = frame(
        spark,
        COMMITS_SCHEMA,
        *((group, "svc", 0, n, at(0)) for group, n in group_offsets),
    )
    target_log = work.log("new")
    commit_log = work.folder("commits", MIGRATED_COMMITS)
    for _ in range(2):
        migrate_topics(topic(spark, *source_records), commits, target_log, commit_log)
    renumbered = [
        row | {"offset_no": offset} for offset, row in enumerate(source_records)
    ]
    assert rows(target_log.read()) == rows(topic(spark, *renumbered))
    migrated_offsets = rows(commit_log.read(), "next_offset", "group_name")
    assert migrated_offsets == [(0, "early"), (1, "between"), (3, "past")]


def test_estimates_distinct_words_for_any_date_range(spark, work):
    texts = ["a b", "b c", "d"]
    lines = topic(
        spark, *(record(text, second=86_400 * n) for n, text in enumerate(texts))
    )
    daily_sketches = work.table("vocabulary", sketches.DAILY_VOCABULARY)
    sketches.summarise_vocabulary(lines, daily_sketches)
    for start_day, end_day, expected in [
        (10, 11, 3),
        (11, 12, 3),
        (12, 12, 1),
        (20, 21, 0),
    ]:
        date_range = date(2025, 3, start_day), date(2025, 3, end_day)
        assert rows(sketches.estimate_distinct_words(daily_sketches, *date_range)) == [
            (expected,)
        ]


def test_count_min_sketch_with_collisions_stays_bounded_and_never_undercounts(
    spark, work
):
    lines = topic(spark, *(record(f"w{n} " * n) for n in range(1, 60)))
    sketch = sketches.CountMinSketch(
        work.table("f", sketches.FREQUENCY_CELLS), depth=2, width=8
    )
    sketch.build(lines)
    assert sketch.cells.read().count() <= 16
    lookups = frame(spark, "n int, word string", *((n, f"w{n}") for n in range(60)))
    assert all(estimate >= n for n, _, estimate in rows(sketch.estimate(lookups)))
