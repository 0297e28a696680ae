"""Tests for the invariants and error bounds of nondeterministic and approximate plans."""

import math
import uuid
from collections import Counter, defaultdict

import pytest

from millrace.plans import calls, shared_sql, tasks, topics, words
from tests.support import rows, run_sql, get_reference_sql


@pytest.fixture
def ask(data_dir):
    return lambda query: rows(run_sql(query, data_dir))


@pytest.fixture
def run(spark, data_dir):
    return lambda plan: plan(spark, str(data_dir))


@pytest.fixture
def true_counts(ask):
    word_counts = ask(
        f"WITH {shared_sql.WORDS} SELECT word, count(*) FROM words GROUP BY word"
    )
    return Counter(dict(word_counts))


def assert_distinct_uuids(values):
    assert [str(uuid.UUID(value)) for value in values] == values
    assert len(set(values)) == len(values)


def assert_keys_colocated_and_ordered(records):
    """Assert that each key maps to one partition, with offsets increasing in sort order.

    Each record is a tuple of (key, sort key, partition, offset).
    """
    positions_by_key = defaultdict(list)
    for key, _, partition, offset in sorted(records):
        positions_by_key[key].append((partition, offset))
    for positions in positions_by_key.values():
        assert (
            positions == sorted(set(positions)) and positions[0][0] == positions[-1][0]
        )


def test_request_reply(run, ask):
    result = run(calls.request_reply)
    requests = ask(
        "SELECT DISTINCT message_id, topic, body FROM outbox_messages "
        "WHERE wants_reply AND topic IS NOT NULL"
    )
    assert rows(
        result, "message_id", "topic", "request_text", "answered", "reply_text"
    ) == [
        (
            message_id,
            topic,
            body,
            body is not None,
            body and body.encode().upper().decode(),
        )
        for message_id, topic, body in requests
    ]
    routes = rows(result, "correlation_id", "return_topic")
    assert_distinct_uuids([call_id for call_id, _ in routes])
    assert all(topic == f"rpc-replies-{call_id}" for call_id, topic in routes)


def test_shared_inbox_calls(spark, data_dir, ask):
    [(inbox,)] = ask("SELECT mode(topic) FROM rpc_replies WHERE topic LIKE 'inbox%'")
    result = calls.shared_inbox_calls(spark, str(data_dir), inbox or "inbox")
    requests = ask(
        "SELECT DISTINCT message_id, body FROM outbox_messages "
        "WHERE wants_reply AND topic IS NOT NULL"
    )
    assert rows(result, "message_id", "return_topic", "answered", "reply_text") == [
        (message_id, inbox, body is not None, body and body.encode().upper().decode())
        for message_id, body in requests
    ]
    assert_distinct_uuids([call_id for (call_id,) in rows(result, "correlation_id")])
    max_offsets_sql = f"SELECT partition_no, max(offset_no) FROM rpc_replies WHERE topic = '{inbox}' GROUP BY 1"
    positions = rows(result.filter("answered"), "reply_partition_no", "reply_offset_no")
    max_offsets = dict(ask(max_offsets_sql))
    assert len(set(positions)) == len(positions)
    assert all(
        partition >= 0 and offset > max_offsets.get(partition, -1)
        for partition, offset in positions
    )


def test_reply_topics_collect(run, ask):
    replies = rows(run(calls.reply_topics_collect))
    assert [row[:6] for row in replies] == ask(
        f"WITH {shared_sql.CALLS} SELECT return_topic, partition_no, offset_no, ts, correlation_id,"
        " reply_text FROM answers WHERE starts_with(return_topic, 'rpc-replies-')"
    )
    assert len({row[6:] for row in replies}) == len(replies)
    assert_keys_colocated_and_ordered(
        (r[4], r[:3], *r[6:]) for r in replies if r[4] is not None
    )


def test_task_submit(run, ask):
    submitted = rows(run(tasks.task_submit))
    generated_ids = {row[0]: row[1] for row in submitted if row[3]}
    assert_distinct_uuids(list(generated_ids.values()))
    orders = ask(
        "SELECT DISTINCT order_id, task_id, ifnull(task_action, 'TEST') FROM task_orders"
    )
    assert submitted == [
        (
            order_id,
            *[generated_ids.get(order_id, task_id)] * 2,
            task_id is None,
            action,
            "INITIAL",
            0,
        )
        for order_id, task_id, action in orders
    ]


def test_topic_write_routed(run, ask):
    written = rows(run(topics.topic_write_routed))
    assert [row[:5] for row in written] == ask(
        "SELECT DISTINCT message_id, topic, routing_key, body, created_at FROM outbox_messages "
        "WHERE topic IS NOT NULL"
    )
    max_offset_rows = ask(
        "SELECT topic, partition_no, max(offset_no) FROM rpc_requests GROUP BY ALL"
    )
    max_offsets = {
        (topic, partition): offset for topic, partition, offset in max_offset_rows
    }
    positions = {(row[1], *row[5:]) for row in written}
    assert len(positions) == len(written)
    assert all(
        p >= 0 and offset > max_offsets.get((topic, p), -1)
        for topic, p, offset in positions
    )
    assert_keys_colocated_and_ordered(
        ((topic, key), (ts, message_id), *position)
        for message_id, topic, key, _, ts, *position in written
        if key is not None
    )


def test_rekey_by_task(run, ask):
    rekeyed = rows(run(topics.rekey_by_task))
    changelog_sql = get_reference_sql(tasks.status_changelog)
    expected = ask(
        f"SELECT partition_no, offset_no, id, n_tasks FROM ({changelog_sql})"
    )
    assert [row[:4] for row in rekeyed] == expected
    assert len({row[4:] for row in rekeyed}) == len(rekeyed)
    assert_keys_colocated_and_ordered(row[2:] for row in rekeyed)


def test_json_record_roundtrip(run, ask):
    assert rows(run(topics.json_record_roundtrip).drop("value_json")) == ask(
        "SELECT DISTINCT order_id, task_id, task_action, list_count([task_id, task_action]) "
        "FROM task_orders"
    )


def test_reply_once_stream(run, ask):
    deduplicated = rows(run(tasks.reply_once_stream))
    replies = ask(
        f"WITH {shared_sql.REPLIES} "
        "SELECT id, worker, action, state, partition_no, offset_no FROM replies"
    )
    assert set(deduplicated) <= set(replies)
    assert Counter(row[:2] for row in deduplicated) == Counter(
        {row[:2] for row in replies}
    )


def test_vocabulary_size_approx(run, ask):
    assert rows(run(words.vocabulary_size_approx)) == [
        (
            day,
            n_words,
            *(pytest.approx(n, rel=0.05, abs=2) for n in (n_distinct, n_stored)),
        )
        for day, n_words, n_distinct, _, n_stored in ask(
            get_reference_sql(words.vocabulary_growth)
        )
    ]


def test_heavy_words_approx(run, true_counts):
    heavy_hitters = rows(run(words.heavy_words_approx))
    total = true_counts.total()
    assert {w for w, n in true_counts.items() if n >= 0.001 * total} <= {
        row[0] for row in heavy_hitters
    }
    for word, estimate, n_words in heavy_hitters:
        assert n_words == total
        assert true_counts[word] >= 0.0005 * total >= abs(estimate - true_counts[word])


def test_word_lookup_approx(run, ask, true_counts):
    results = rows(run(words.word_lookup_approx))
    assert [row[:2] for row in results] == ask(
        "SELECT DISTINCT lookup_id, word FROM word_lookups"
    )
    estimates = dict(row[1:] for row in results)
    assert all(estimates[word] == estimate for _, word, estimate in results)
    assert estimates.pop(None, None) is None
    errors = [estimate - true_counts[word] for word, estimate in estimates.items()]
    assert all(error >= 0 for error in errors)
    error_bound = math.ceil(0.0001 * true_counts.total())
    assert sum(error > error_bound for error in errors) <= 0.01 * len(errors)


def test_reply_latency_quantiles_approx(run, ask):
    latencies = dict(
        ask(
            f"WITH {shared_sql.MATCHED_CALLS} SELECT topic, list(latency ORDER BY latency) "
            "FROM matched WHERE latency IS NOT NULL GROUP BY topic"
        )
    )
    estimates = rows(run(calls.reply_latency_quantiles_approx))
    assert [row[:2] for row in estimates] == [
        (t, p) for t in latencies for p in (50, 90, 99)
    ]
    for topic, percentile, n, estimate in estimates:
        assert n == len(latencies[topic])
        min_rank = max(1, math.floor((percentile / 100 - 0.005) * n))
        max_rank = min(n, math.ceil((percentile / 100 + 0.005) * n))
        assert (
            latencies[topic][min_rank - 1] <= estimate <= latencies[topic][max_rank - 1]
        )


LABELLED_CALLS_SQL = f"""
WITH {shared_sql.MATCHED_CALLS},
labelled AS (
    SELECT *, replied_at IS NULL AS lost, ts < TIMESTAMPTZ '2025-03-13 00:00:00+00' AS trains
    FROM matched)
SELECT topic, partition_no, offset_no, lost,
    avg(lost::INTEGER) FILTER (trains) OVER (PARTITION BY topic) AS loss_rate
FROM labelled QUALIFY NOT trains"""


def test_request_timeout_model_scores_every_held_out_call(run, ask):
    scores = rows(run(calls.request_timeout_model))
    assert [row[:4] for row in scores] == [row[:4] for row in ask(LABELLED_CALLS_SQL)]
    assert all(0 <= row[4] <= 1 for row in scores)


def test_request_timeout_model_beats_loss_rate_baseline_on_held_out_calls(
    spark, data_root
):
    def squared_error(scores):
        return sum(
            (probability - label) ** 2 for *_, label, probability in rows(scores)
        )

    large_data_dir = data_root / "sf0.1"
    model_error = squared_error(calls.request_timeout_model(spark, str(large_data_dir)))
    assert model_error < squared_error(run_sql(LABELLED_CALLS_SQL, large_data_dir))
