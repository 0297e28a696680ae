"""Tests for atomicity, idempotency and data preservation in batch folders, logs and tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, lit, spark_partition_id
from pyspark.sql.streaming import DataStreamReader

from millrace.schemas import ENVELOPE_SCHEMA, POSITION_COLUMNS
from millrace.sources.broker import BrokerLog, from_connector
from millrace.sources.files import SharedPath
from millrace.sources.folders import BatchFolder, ConcurrentWriteError
from millrace.sources.scratch import materialize, scratch_scope
from millrace.sources.tables import TableSpec
from millrace.sources.topics import build_records, validate_envelope_schema
from tests.support import add_file, arrow, at, frame, physical_plan, record, rows, topic

PAIR_SCHEMA = "key string, n bigint"


def create_keyed_records(spark, *pairs):
    return build_records(
        frame(spark, PAIR_SCHEMA, *pairs),
        topic=lit("t"),
        key=col("key"),
        value=col("n").cast("string"),
        sequence=["n"],
        origin=["n"],
    )


def test_append_is_idempotent_per_token(spark, work):
    folder = work.folder("numbers", "id bigint")
    assert rows(folder.read()) == []
    tokens = enumerate(("a", "b", "a", None))
    stored = [rows(folder.append(spark.range(n, n + 1), token)) for n, token in tokens]
    assert stored == [[(0,)], [(1,)], [(0,)], [(3,)]]
    assert rows(folder.read_batches(range(3)), "batch_no", "id") == [
        (0, 0),
        (1, 1),
        (2, 3),
    ]
    assert folder.read().count() == 3


def test_append_can_be_retried_after_crash_before_rename(spark, work, monkeypatch):
    def fail_move(*_):
        raise OSError("staged crash")

    folder = work.folder("numbers", "id bigint")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SharedPath, "move_to", fail_move)
        folder.append(spark.range(1), "first")
    folder.append(spark.range(5, 6), "second")
    for _ in range(2):
        assert rows(folder.append(spark.range(1), "first")) == [(0,)]
    assert rows(folder.read()) == [(0,), (5,)]


def test_concurrent_appends_with_same_token_write_once(spark, work):
    folder = work.folder("numbers", "id bigint")
    with ThreadPoolExecutor() as pool:
        list(pool.map(folder.append, [spark.range(2)] * 3, ["same"] * 3))
    assert rows(folder.read()) == [(0,), (1,)]
    assert not list(Path(str(folder.path)).rglob("_staging*"))


def test_append_does_not_scan_older_batches(spark, work, monkeypatch):
    log, searched_paths = work.log("t"), []
    for n in range(3):
        log.append(create_keyed_records(spark, ("a", n)), f"token {n}")
    original_last_match = SharedPath.last_match

    def spy_last_match(folder, pattern):
        searched_paths.append(f"{folder}/{pattern}")
        return original_last_match(folder, pattern)

    monkeypatch.setattr(SharedPath, "last_match", spy_last_match)
    log.append(create_keyed_records(spark, ("a", 3)), "token 3")
    assert set(re.findall(r"batch_no=0*([^/\n]+)/", "\n".join(searched_paths))) == {
        "2",
        "3",
    }
    assert f"{log.path}/batch_no=*" not in searched_paths


def test_failed_write_leaves_no_partial_data(spark, work):
    folder = work.folder("numbers", "id bigint")
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        folder.append(failing_df, "token")
    assert rows(folder.read()) == []
    folder.append(spark.range(2), "token")
    assert rows(folder.read()) == [(0,), (1,)]


def test_publish_does_not_overwrite_existing_batch(spark, work):
    folder = work.folder("numbers", "id bigint")
    folder.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        folder.publish(spark.range(5), 0, "late")
    assert rows(folder.read()) == [(0,)]
    assert not list(Path(str(folder.path)).rglob("_staging*"))


def test_appends_preserve_partition_and_order_per_key(spark, work):
    log = work.log("t")
    for numbers in (range(0, 60), (), range(60, 90)):
        pairs = [(["a", "a", "b", "", None][n % 5], n) for n in reversed(numbers)]
        log.append(create_keyed_records(spark, *pairs))
    stored = rows(
        log.read("n bigint"), "offset_no", "partition_no", "msg_key", "origin.n"
    )
    assert len({row[:2] for row in stored}) == 90
    for key in (b"a", b"b", b""):
        key_rows = [
            (partition, n)
            for _, partition, stored_key, n in stored
            if stored_key == key
        ]
        assert key_rows == sorted(key_rows) and key_rows[0][0] == key_rows[-1][0]


def test_new_offsets_start_after_external_files_and_archives(spark, work):
    log = work.log("t")
    add_file(Path(str(log.path)), arrow([record("old", offset=2**40)]))
    assert log.append(create_keyed_records(spark, ("a", 1))).first().offset_no > 2**40
    assert rows(log.read(), "msg_value") == [(b"1",), (b"old",)]

    continued_log = work.log("u", follows=topic(spark, record(offset=2**50)))
    assert (
        continued_log.append(create_keyed_records(spark, ("a", 1))).first().offset_no
        > 2**50
    )


def test_concurrent_writers_get_unique_positions(spark, work):
    log = work.log("t")
    batches = [create_keyed_records(spark, ("a", n), ("b", n)) for n in range(3)]
    with ThreadPoolExecutor() as pool:
        list(pool.map(log.append, batches))
    assert len(set(rows(log.read(), *POSITION_COLUMNS))) == log.read().count() == 6


def test_subscribe_validates_schema_and_pushes_down_topic_filter(spark, work):
    log = work.log("many")
    log.mirror(topic(spark, record("x", topic="a"), record("y", topic="A")))
    subscribed_df = log.subscribe(["a", "absent"])
    assert rows(subscribed_df, "msg_value") == [(b"x",)]
    assert "PushedFilters: [In(topic" in physical_plan(subscribed_df)

    invalid_log = work.log("other")
    log.read().drop("ts").withColumn("msg_key", lit("")).write.parquet(
        str(invalid_log.path)
    )
    with pytest.raises(
        ValueError, match="ts should be timestamp.*msg_key should be binary"
    ):
        invalid_log.subscribe(["a"])


def test_table_versions_remain_readable_after_later_writes(spark, work):
    table = replace(work.table("t", TableSpec(PAIR_SCHEMA, ("key",))), fold_after=2)
    table.upsert(frame(spark, PAIR_SCHEMA, ("a", 5), ("b", 1)))
    snapshot_df = table.read()
    for n in (4, 3, 2):
        table.upsert(frame(spark, PAIR_SCHEMA, ("a", n), (f"new{n}", n)))
    assert rows(table.read()) == [
        ("a", 2),
        ("b", 1),
        ("new2", 2),
        ("new3", 3),
        ("new4", 4),
    ]
    assert len({Path(path).parent for path in table.read().inputFiles()}) <= 2

    table.replace(frame(spark, PAIR_SCHEMA, ("only", 1)))
    assert rows(table.read()) == [("only", 1)]
    assert rows(snapshot_df) == rows(table.read(version=0)) == [("a", 5), ("b", 1)]


def test_compaction_preserves_concurrent_upsert(spark, work, monkeypatch):
    table = work.table("t", TableSpec(PAIR_SCHEMA, ("key",)))
    publish = BatchFolder.publish

    def publish_after_upsert(folder, df, batch_no, token, marks=()):
        if marks:
            table.upsert(frame(spark, PAIR_SCHEMA, ("between", 3)))
        publish(folder, df, batch_no, token, marks)

    monkeypatch.setattr(BatchFolder, "publish", publish_after_upsert)
    for pair in (("a", 1), ("b", 2)):
        replace(table, fold_after=1).upsert(frame(spark, PAIR_SCHEMA, pair))
    assert rows(table.read()) == [("a", 1), ("b", 2), ("between", 3)]


def test_sorted_table_orders_keys_within_each_file(spark, work):
    table = work.table("t", TableSpec(PAIR_SCHEMA, ("key",), is_sorted=True))
    table.replace(
        frame(spark, PAIR_SCHEMA, *((str(n * 7 % 50), n) for n in range(50))).coalesce(
            2
        )
    )
    for path in table.read().inputFiles():
        keys = pq.read_table(path, partitioning=None)["key"].to_pylist()
        assert keys == sorted(keys)


def test_upsert_keeps_latest_row_by_ordering_column(spark, work):
    table = work.table("t", TableSpec(PAIR_SCHEMA, ("key",), newest_by=("n",)))
    for n in (2, 9, 4):
        table.upsert(frame(spark, PAIR_SCHEMA, ("a", n)))
    filtered_df = table.read().filter(col("key") == "a")
    assert rows(filtered_df) == [("a", 9)]
    assert "EqualTo(key,a)" in physical_plan(filtered_df)


def test_scratch_uses_checkpoint_dir_and_removes_only_scoped_paths(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_file = materialize(spark.range(3)).inputFiles()[0]
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in scoped_file
    assert not Path(scoped_file.removeprefix("file://")).exists()
    assert unscoped_df.count() == 3


def test_from_connector_converts_rows_to_envelopes(spark):
    connector_df = frame(
        spark,
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,"
        " timestampType int, headers array<struct<key: string, value: binary>>",
        (b"k", b"v", "t", 1, 2, at(3), 0, [{"key": "h", "value": b"x"}]),
    )
    expected = record("v", "k", partition=1, offset=2, second=3, headers=[("h", "x")])
    envelopes_df = from_connector(connector_df)
    validate_envelope_schema(envelopes_df.schema)
    assert rows(envelopes_df) == [
        tuple(expected[name] for name in ENVELOPE_SCHEMA.names)
    ]


def test_broker_log_sends_each_key_in_order_from_one_task(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(BrokerLog, "send", lambda _, df: sent.append(df))
    pairs = [("ab"[n % 2], n) for n in reversed(range(20))]
    BrokerLog(spark, "unused", ["t"]).append(create_keyed_records(spark, *pairs))
    assert sent[0].columns == ["topic", "key", "value", "headers"]
    key_rows = [
        r
        for r in sent[0].withColumn("task", spark_partition_id()).collect()
        if r.key == b"a"
    ]
    assert [int(row.value) for row in key_rows] == list(range(0, 20, 2))
    assert len({row.task for row in key_rows}) == 1


def test_broker_log_sends_partition_only_when_explicitly_set(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(BrokerLog, "send", lambda _, df: sent.append(df))
    log = BrokerLog(spark, "unused", ["t"])
    source_df = topic(spark, record("v", "k", partition=5))
    log.append(
        build_records(
            source_df, topic=lit("t"), value=lit(None), partition=source_df.partition_no
        )
    )
    log.mirror(source_df)
    assert rows(sent[0], "partition") == [(5,)] and "partition" not in sent[1].columns


@pytest.mark.parametrize(
    ("pattern", "subscription"),
    [(None, {"subscribe": "a,b"}), ("x.*", {"subscribePattern": "x.*"})],
)
def test_broker_log_subscribes_by_topic_list_or_pattern(
    spark, monkeypatch, pattern, subscription
):
    monkeypatch.setattr(DataStreamReader, "load", lambda _, **options: options)
    monkeypatch.setattr(
        "millrace.sources.broker.from_connector", lambda options: options
    )
    options = BrokerLog(spark, "unused", ["a", "b"]).stream(pattern)
    assert {
        k: v for k, v in options.items() if k.startswith("subscribe")
    } == subscription
    assert (options["startingOffsets"], options["includeHeaders"]) == (
        "earliest",
        "true",
    )
