"""Unit tests for column expressions and JSON decoding."""

import re
import uuid
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from millrace.functions.codecs import bytes_to_long, json_bytes, long_to_bytes
from millrace.functions.headers import destination, header_list, last_header
from millrace.functions.ids import stable_uuid
from millrace.functions.text import ascii_upper, tokens, utf8, words
from millrace.functions.times import (
    DAY,
    HOUR,
    floor_time,
    millis_between,
    shift_time,
    utc_day,
)
from millrace.operators.payloads import decode_json
from millrace.schemas import STATUS_SCHEMA, STATUS_SUMMARY_SCHEMA, TASK_SCHEMA
from millrace.session import session_settings
from tests.support import at, count_bytes, frame, record, rows, topic

few_examples = settings(max_examples=10, deadline=None, database=None)


def evaluate(spark, data_type, func, values):
    input_df = frame(spark, f"n int, x {data_type}", *enumerate(values))
    return [result for _, result in rows(input_df.select("n", func(col("x"))))]


def check(spark, data_type, func, cases):
    assert (
        dict(zip(cases, evaluate(spark, data_type, func, cases), strict=True)) == cases
    )


def test_tokens(spark):
    cases = {
        "hello world": ["hello", "world"],
        "Hello, WORLD!": ["hello", "world"],
        " hi": ["", "hi"],
        "": [""],
        "!!!": [],
        " ": [],
        "\n": [],
        "don't a_b 3.5": ["don", "t", "a_b", "3", "5"],
        "café olé": ["caf", "ol"],
        "élan": ["", "lan"],
        "\N{KELVIN SIGN}m İz": ["km", "i", "z"],
        None: None,
    }
    check(spark, "string", tokens, cases)


def test_words_ignore_default_jvm_locale(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        check(spark, "string", words, {"INDIA é": ["india"]})
    finally:
        locale_class.setDefault(original_locale)


def test_words_are_never_empty(spark):
    check(spark, "string", words, {" hi!": ["hi"], "": [], "élan": ["lan"], None: None})


@few_examples
@given(st.lists(st.text("aZ_9 ,\né\N{KELVIN SIGN}İ") | st.text(), min_size=20))
def test_tokens_match_regex_split_without_trailing_empty_strings(spark, texts):
    def reference_split(text):
        parts = re.split(r"\W+", text.lower(), flags=re.ASCII)
        while text and parts and not parts[-1]:
            parts.pop()
        return parts

    assert evaluate(spark, "string", tokens, texts) == [
        reference_split(text) for text in texts
    ]


@few_examples
@given(st.lists(st.binary() | st.text().map(str.encode), min_size=20))
def test_invalid_utf8_decodes_to_replacement_characters(spark, values):
    expected = [value.decode(errors="replace") for value in values]
    assert evaluate(spark, "binary", utf8, values) == expected


def test_ascii_upper_preserves_non_ascii_characters(spark):
    check(
        spark, "string", ascii_upper, {"straße é z": "STRAßE é Z", "": "", None: None}
    )


def test_counts_round_trip_across_int64_range(spark):
    counts = [0, 1, 2, -1, 2**32, 2**63 - 1, -(2**63)]
    check(
        spark,
        "bigint",
        long_to_bytes,
        {None: None, **{n: count_bytes(n) for n in counts}},
    )
    check(spark, "binary", bytes_to_long, {count_bytes(n): n for n in counts})
    check(
        spark,
        "binary",
        bytes_to_long,
        dict.fromkeys([None, b"", b"\x01" * 7, b"\xff" * 12]),
    )


def test_destination_uses_last_return_topic_header(spark):
    cases = [
        (None, None, None),
        ([], None, None),
        ([("return_topic", "NO")], "NO", None),
        ([("return_topic", "no")], "no", "no"),
        ([("return_topic", "a"), ("other", "z"), ("return_topic", " b")], " b", " b"),
        ([("return_topic", "a"), ("return_topic", None)], None, None),
        ([("Return_Topic", "a"), (None, "b")], None, None),
    ]
    requests_df = topic(spark, *(record(headers=headers) for headers, _, _ in cases))
    routed_df = requests_df.select(
        "offset_no", last_header("return_topic"), destination()
    )
    assert [row[1:] for row in rows(routed_df)] == [case[1:] for case in cases]


def test_header_list_omits_null_values(spark):
    cases = {"x": [{"hdr_key": "name", "hdr_value": b"x"}], None: []}
    check(spark, "string", lambda value: header_list({"name": value}), cases)


def test_stable_uuid_matches_uuid5(spark):
    namespace = uuid.uuid5(uuid.NAMESPACE_URL, "scope")
    expected = {
        number: str(uuid.uuid5(namespace, str(number))) for number in range(-3, 60)
    }
    check(spark, "bigint", lambda name: stable_uuid("scope", name), expected)


def test_time_functions_ignore_session_time_zone(spark):
    before_dst = datetime(2025, 3, 8, 23, 59, 59, 999_999, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        day_cases = {at(0): date(2025, 3, 10), at(-0.001): date(2025, 3, 9)}
        check(
            spark, "timestamp", utc_day, {**day_cases, before_epoch: date(1969, 12, 31)}
        )
        hour_cases = {at(3599.9): at(0), before_epoch: before_epoch.replace(minute=0)}
        check(spark, "timestamp", lambda ts: floor_time(ts, HOUR), hour_cases)
        shift_cases = {before_dst: before_dst + DAY}
        check(spark, "timestamp", lambda ts: shift_time(ts, DAY), shift_cases)


def test_millis_between_rounds_down(spark):
    cases = {at(0.0019): 1, at(0): 0, at(-0.0001): -1, at(-2): -2000, None: None}
    check(spark, "timestamp", lambda ts: millis_between(lit(at(0)), ts), cases)


def test_json_dialect(spark):
    # The malformed payloads are synthetic test data.
    malformed = ['{"id":"t"', "[]", '[{"id":"t"}]', "NULL", "7", " ", "\n"]
    cases = {
        '{"id":"t","action":"A","state":"S","worker":"1"}': ("ok", "t", "A", "S", "1"),
        "{id: 't', 'state': \"S\"}": ("ok", "t", None, "S", None),
        '{"ID":"t","extra":{"id":"x"},"_unparsed":"y"}': ("ok", None, None, None, None),
        '{"id":"a","id":"b","state":"S","state":null}': ("ok", "b", None, None, None),
        '{"id":12,"state":true,"action":"\\u003c\\n"}': (
            "ok",
            "12",
            "<\n",
            "true",
            None,
        ),
        b'{"id":"\xff"}': ("ok", "�", None, None, None),
        **dict.fromkeys([None, "", "null", " null\n"], ("null", *[None] * 4)),
        **dict.fromkeys(malformed, ("malformed", *[None] * 4)),
    }
    decoded_df = decode_json(topic(spark, *map(record, cases)), TASK_SCHEMA)
    actual = rows(decoded_df, "offset_no", "verdict", "payload.*")
    assert [row[1:] for row in actual] == list(cases.values())


@pytest.mark.parametrize(
    "schema", [STATUS_SCHEMA, STATUS_SUMMARY_SCHEMA, "id string, state string"]
)
def test_json_object_validation_is_consistent_across_schemas(spark, schema):
    mistyped_tasks = [
        '"x"',
        "7",
        '{"id":"inner"}',
        '[7, {"id":"inner","state":"inner"}]',
    ]
    payloads = [
        f'{{"id":"b","tasks":{tasks},"state":"OK"}}' for tasks in mistyped_tasks
    ]
    decoded_df = decode_json(
        topic(spark, *map(record, [*payloads, '{"tasks":"x"', " "])), schema
    )
    actual = rows(decoded_df, "offset_no", "verdict", "payload.id", "payload.state")
    assert [row[1:] for row in actual] == [("ok", "b", "OK")] * 4 + [
        ("malformed", None, None)
    ] * 2


@pytest.mark.parametrize(
    ("schema", "cases"),
    [
        (
            "array<struct<id: string>>",
            {
                "[]": [],
                "[{id: 1}, null]": [{"id": "1"}, None],
                " {'id': 'a'}": [{"id": "a"}],
            },
        ),
        ("map<string, array<int>>", {"{}": [], '{"": [1, null]}': [("", [1, None])]}),
        ("array<int>", {"[1, 2]": [1, 2]}),
    ],
)
def test_arrays_and_maps_are_never_partially_decoded(spark, schema, cases):
    # The malformed payloads are synthetic test data.
    expected = {text: ("ok", value) for text, value in cases.items()}
    expected |= dict.fromkeys([None, "", "null"], ("null", None))
    expected |= dict.fromkeys(
        [" ", "[{}, 7]", "[[]]", "[{}", '{"a":[1]', "x"], ("malformed", None)
    )
    decoded_df = decode_json(topic(spark, *map(record, expected)), schema)
    actual = rows(decoded_df, "offset_no", "verdict", "payload")
    assert [row[1:] for row in actual] == list(expected.values())


def test_json_encoding_omits_null_fields(spark):
    values = [{"a": "", "b": None}, {"a": None, "b": None}, None]
    encoded = evaluate(spark, "struct<a: string, b: string>", json_bytes, values)
    assert encoded == [b'{"a":""}', b"{}", None]


@few_examples
@given(st.lists(st.tuples(*[st.none() | st.text()] * 4), min_size=10))
def test_json_round_trip(spark, tasks):
    tasks_df = frame(spark, TASK_SCHEMA, *tasks)
    encoded_df = tasks_df.select(json_bytes(struct("*")).alias("msg_value"))
    assert rows(decode_json(encoded_df, TASK_SCHEMA), "payload.*") == rows(tasks_df)
