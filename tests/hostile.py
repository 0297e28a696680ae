"""Generates a small adversarial dataset with frequent edge cases.

All data is synthetic, including the invalid bytes and truncated JSON. Keys are skewed: one word, one
task id and one call each account for about a third of their topic. Timestamps have ties and fall on
window and day boundaries, and offsets repeat across partitions.
"""

import json
import random
from collections import defaultdict
from pathlib import Path

import pyarrow as pa

from millrace.schemas import (
    COMMITS_SCHEMA,
    OUTBOX_SCHEMA,
    ROSTER_SCHEMA,
    TASK_ORDERS_SCHEMA,
    WORD_LOOKUPS_SCHEMA,
)
from tests.support import add_file, arrow, at, count_bytes, record

DAY = 86_400
LINES = [
    *[
        "hot hot, Hot!",
        "hot world",
        "hello world",
        "Hello, WORLD!",
        " hi",
        "don't a_b 3.5",
    ],
    *[
        "",
        " ",
        "!!!",
        None,
        "café olé",
        "élan",
        "a\nb\n",
        "\n",
        "﻿bom",
        "日本語",
        "a\x00b",
    ],
    *["İz K", b"bad\xffbyte", b"\xe2\x82cut", b"\xed\xa0\x80", "long " * 900],
]
WORDS = [*["hot"] * 5, "world", "hello", "hi", "", "Hot", " hot", "é", "absent", None]
COUNTS = [0, 1, 1, 2, 2, 3, 5, -1, 2**63 - 1, 2**63 - 2, -(2**63), -(2**63) + 1]
BROKEN_JSON = [
    *[None, "", " ", "null", " null ", "{", '{"id":"t1"', "<p>", "7"],
    *[
        "[]",
        '[{"id":"t1"}]',
        " [null, {id: 2}, {}]",
        '[{"id":"t1"}, 7]',
        '[{"id":"t1"}',
        "[[]]",
    ],
]
ACTIONS = ["TEST", "", None, 'say "hi" \\ <b>&', "PRÜFEN 😀", "it's"]
WORKERS = [("01", True), ("", True), ("a/=%", True), ("4", False), ("5", None)]
SERVICES = [*["svc-quote"] * 3, "svc-ledger", "svc-Quote", "svc-a", "svc-b"]


class TableGenerator:
    """Generates random test tables from a seed."""

    def __init__(self, seed: int, size: int = 300):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.size = size

    def all(self) -> dict[str, pa.Table]:
        requests = self.log(self.request)
        return {
            "documents": pa.table(
                {"text": [t for t in LINES if not isinstance(t, bytes)]}
            ),
            "text_lines": self.log(self.line),
            "count_updates": self.log(self.count_update),
            "task_inputs": self.log(self.task_input),
            "task_statuses": self.log(self.status),
            "task_replies": self.log(self.worker_reply),
            "rpc_requests": requests,
            "rpc_replies": self.log(self.service_reply),
            "outbox_messages": self.export(self.message, OUTBOX_SCHEMA),
            "task_orders": self.export(self.order, TASK_ORDERS_SCHEMA),
            "word_lookups": self.export(self.word_lookup, WORD_LOOKUPS_SCHEMA),
            "reader_commits": self.commits(requests),
            "worker_roster": arrow(
                [{"worker": w, "enabled": e} for w, e in WORKERS], ROSTER_SCHEMA
            ),
        }

    def second(self, key: object = None) -> float:
        """Return a time in seconds near one of a few midnights, usually the same midnight per key."""
        rng = (
            self.random if key is None or self.chance(0.1) else random.Random(str(key))
        )
        midnight = rng.choice([1, 2, 3, 4, 6]) * DAY
        boundary_offset = self.pick(
            [0, 0, 0, 0.5, 1, -1, 30, 60, -60, 120, 300, 600, 660, 720, 3600]
        )
        return (
            midnight + boundary_offset + self.pick([0, 0, 0, 0, 0.001, -0.001, 0.0005])
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def task_id(self) -> str | None:
        regular_id = f"t{self.random.randrange(self.size // 3)}"
        return self.pick(
            [*["hot"] * 7, *[regular_id] * 10, regular_id.upper(), "", "7", None]
        )

    def log(self, make_record) -> pa.Table:
        next_offsets = defaultdict(lambda: self.pick([0, 0, 1000, 2**32]))
        records = []
        while len(records) < self.size:
            row = (
                dict(self.pick(records))
                if records and self.chance(0.1)
                else make_record()
            )
            row["partition_no"] = self.pick([0, 0, 1, 2])
            topic_partition = row["topic"], row["partition_no"]
            row["offset_no"] = next_offsets[topic_partition]
            next_offsets[topic_partition] += self.pick([1, 1, 1, 1, 2, 40])
            records.append(row)
        self.random.shuffle(records)
        return arrow(records)

    def export(self, make_row, schema) -> pa.Table:
        rows = [make_row(row_id) for row_id in range(self.size // 2)]
        return arrow(rows + self.random.choices(rows, k=10) + [rows[0]] * 30, schema)

    def line(self) -> dict:
        key = self.pick(["feed", "feed", "FEED", "", None, b"\xff", b"\xfe"])
        return record(self.pick(LINES), key, topic="text", second=self.second())

    def count_update(self) -> dict:
        value = self.pick(
            [*map(count_bytes, COUNTS), None, None, b"", b"123", b"123456789"]
        )
        key = self.pick([*WORDS, *(f"w{self.random.randrange(40)}" for _ in range(4))])
        return record(
            value,
            None if key == "absent" else key,
            topic="counts",
            second=self.second(),
        )

    def task(self, task_id, states) -> dict:
        fields = {
            "id": 7 if task_id == "7" and self.chance(0.5) else task_id,
            "action": self.pick(ACTIONS),
            "state": self.pick([*states, *states, "ok", " OK", None]),
            "worker": self.pick(["1", "1", "2", 2, "3", "", None]),
        }
        return {
            name: v for name, v in fields.items() if v is not None or self.chance(0.5)
        }

    def spell(self, fields: dict) -> str | None:
        """Serialize fields in varying JSON styles to mimic different producers, or return a bad payload."""
        if self.chance(0.1):
            return self.pick(BROKEN_JSON)
        pairs = list(fields.items())
        self.random.shuffle(pairs)
        extras = [
            ("STATE", "OK"),
            ("n", 1.5),
            ("n", "1"),
            ("on", True),
            ("meta", {"id": "x"}),
        ]
        extras += [("tags", ["a"]), ("", None), ("=", "{")]
        extras += [("state", "overridden"), ("state", False)]
        pairs = self.random.sample(extras, self.pick([0, 0, 0, 1, 2])) + pairs
        quote = self.pick(['"', '"', '"', "'", ""])

        def format_key(key: str) -> str:
            return f"{quote}{key}{quote}" if key.isalpha() else json.dumps(key)

        ensure_ascii = self.chance(0.5)
        members = (
            f"{format_key(key)}: {json.dumps(v, ensure_ascii=ensure_ascii)}"
            for key, v in pairs
        )
        return "{" + self.pick([",", " ,\n"]).join(members) + "}"

    def task_input(self) -> dict:
        task_id = self.task_id()
        value = self.spell(
            self.task(task_id, ["INITIAL", "OK", True]) if self.chance(0.95) else {}
        )
        return record(value, task_id, topic="json-input", second=self.second())

    def status(self) -> dict:
        task_id = self.task_id()
        fields = self.task(task_id, ["INITIAL", "INITIAL", "INITIAL", "PENDING", "OK"])
        if self.chance(0.9):
            replies = [
                self.task(task_id, ["OK"]) for _ in range(self.pick([0, 0, 1, 2, 3]))
            ]
            fields["tasks"] = self.pick(
                [*[replies] * 6, [*replies, None], None, "x", {"id": "x"}]
            )
        key = self.pick([*[task_id] * 12, self.task_id(), b"\xff", b"\xfe"])
        headers = self.headers([("correlation_id", "c")] if self.chance(0.3) else [])
        value = self.spell(fields)
        second = self.second(task_id)
        return record(value, key, topic="json-status", second=second, headers=headers)

    def worker_reply(self) -> dict:
        task_id = self.task_id()
        value = self.spell(self.task(task_id, ["OK", "OK", "FAILED"]))
        second = self.second(task_id)
        return record(
            value, topic="json-status_return", second=second, headers=self.headers([])
        )

    def route(self) -> tuple[str, str]:
        call_no = 0 if self.chance(0.35) else self.random.randrange(self.size // 2)
        return f"c{call_no}", ["inbox", *[f"rpc-replies-{call_no}"] * 2][call_no % 3]

    def headers(self, base_headers: list) -> list | None:
        noise = [
            ("return_topic", None),
            ("correlation_id", None),
            ("Return_Topic", "x"),
        ]
        noise += [
            ("return_topic", "NO"),
            ("correlation_id", b"\xff"),
            ("correlation_id", ""),
        ]
        before, after = (
            self.random.sample(noise, self.pick([0] * 7 + [1])) for _ in range(2)
        )
        return before + [
            h for h in base_headers if self.chance(0.93)
        ] + after or self.pick([None, []])

    def request(self) -> dict:
        call_id, return_topic = self.route()
        if self.chance(0.08):
            return_topic = self.pick(["NO", "no", "", *SERVICES])
        headers = self.headers(
            [("correlation_id", call_id), ("return_topic", return_topic)]
        )
        value = self.pick([*LINES, "x" * 4096])
        service = self.pick(SERVICES)
        return record(
            value, topic=service, second=self.second(call_id), headers=headers
        )

    def service_reply(self) -> dict:
        call_id, return_topic = self.route()
        topic = self.pick([*[return_topic] * 8, "elsewhere", "inbox"])
        headers = self.headers([("correlation_id", call_id)])
        return record(
            self.pick(LINES), topic=topic, second=self.second(call_id), headers=headers
        )

    def message(self, message_id: int) -> dict:
        return {
            "message_id": message_id,
            "created_at": at(self.second()),
            "topic": self.pick([*SERVICES, "svc-new", "", None]),
            "routing_key": self.pick(["hot", "hot", "a", "A", "", None]),
            "body": self.pick([line for line in LINES if not isinstance(line, bytes)]),
            "return_topic": self.pick(["inbox", "NO", "no", "", None]),
            "wants_reply": self.pick([True, True, False, None]),
        }

    def order(self, order_id: int) -> dict:
        return {
            "order_id": order_id,
            "ordered_at": at(self.second()),
            "task_id": None if order_id == 7 or self.chance(0.2) else self.task_id(),
            "task_action": self.pick(ACTIONS),
        }

    def word_lookup(self, lookup_id: int) -> dict:
        return {
            "lookup_id": lookup_id,
            "asked_at": at(self.second()),
            "word": self.pick(WORDS),
        }

    def commits(self, requests: pa.Table) -> pa.Table:
        commits = [
            {
                "group_name": self.pick(
                    [*[f"{row['topic']}_group"] * 3, "audit", "svc-a_group"]
                ),
                "topic": self.pick([*[row["topic"]] * 9, "svc-gone"]),
                "partition_no": self.pick([*[row["partition_no"]] * 9, 9]),
                "next_offset": row["offset_no"] + self.pick([0, 1, 1, 5000]),
                "committed_at": at(self.pick([0, 1, 2])),
            }
            for row in self.random.sample(requests.to_pylist(), 40)
        ]
        return arrow(commits + commits[:5], COMMITS_SCHEMA)


def write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> Path:
    """Write each table as a directory of two Parquet files."""
    for name, table in tables.items():
        midpoint = table.num_rows // 2
        add_file(output_dir / f"{name}.parquet", table.slice(0, midpoint))
        add_file(output_dir / f"{name}.parquet", table.slice(midpoint))
    return output_dir
