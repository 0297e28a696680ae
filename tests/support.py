"""Helpers for building test data and comparing results."""

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.plans.catalog import Plan
from millrace.schemas import ENVELOPE_SCHEMA, Schema, as_struct

START = datetime(2025, 3, 10, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def as_bytes(value: str | bytes | None) -> bytes | None:
    return value.encode() if isinstance(value, str) else value


def count_bytes(count: int) -> bytes:
    return count.to_bytes(8, "big", signed=True)


def record(
    value=None, key=None, *, topic="t", partition=0, offset=None, second=0, headers=None
):
    """Build a message envelope. :func:`assign_offsets` fills in a missing offset by position."""
    return {
        "topic": topic,
        "partition_no": partition,
        "offset_no": offset,
        "ts": at(second),
        "msg_key": as_bytes(key),
        "msg_value": as_bytes(value),
        "headers": headers
        and [{"hdr_key": k, "hdr_value": as_bytes(v)} for k, v in headers],
    }


def call(call_id, return_topic="inbox", value="ask", topic="svc", **envelope):
    headers = [("correlation_id", call_id), ("return_topic", return_topic)]
    return record(value, topic=topic, headers=headers, **envelope)


def answer(call_id, value="answer", topic="inbox", **envelope):
    return record(value, topic=topic, headers=[("correlation_id", call_id)], **envelope)


def assign_offsets(records: Iterable[dict], start_offset: int = 0) -> list[dict]:
    return [
        {**message, "offset_no": offset} if message["offset_no"] is None else message
        for offset, message in enumerate(records, start_offset)
    ]


def arrow(records: list[dict], schema: Schema = ENVELOPE_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(as_struct(schema)))


def frame(spark: SparkSession, schema: Schema, *data: tuple) -> DataFrame:
    column_names = as_struct(schema).names
    records = [dict(zip(column_names, row, strict=True)) for row in data]
    return spark.createDataFrame(arrow(records, schema))


def topic(spark: SparkSession, *records: dict) -> DataFrame:
    return spark.createDataFrame(arrow(assign_offsets(records)))


def add_file(directory: Path, table: pa.Table) -> None:
    """Atomically add a Parquet file to a directory, as streaming file sources require."""
    directory.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(directory.glob('part-*')))}.parquet"
    pq.write_table(table, directory / f"_{filename}")
    (directory / f"_{filename}").rename(directory / filename)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC regardless of the session time zone."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    normalized_columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in result.columns
    ]
    return sorted(
        zip(*(column.to_pylist() for column in normalized_columns), strict=True),
        key=_sort_key,
    )


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, counting duplicates and ignoring row order."""
    assert actual_df.columns == expected.column_names
    actual_rows = rows(actual_df)
    expected_rows = rows(expected)
    if any(pa.types.is_floating(data_type) for data_type in expected.schema.types):
        assert actual_rows == [tuple(map(_approximate, row)) for row in expected_rows]
    else:
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        assert (list(extra)[:5], list(missing)[:5]) == ([], [])


def get_reference_sql(plan: Plan) -> str | None:
    """Return the reference SQL for a plan, or None if it has no fixed expected result."""
    return getattr(import_module(f"{plan.__module__}_sql"), plan.__name__.upper(), None)


def run_sql(query: str, data_dir: Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            if path.stem in query:
                files = path / "part-*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _approximate(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _sort_key(row: tuple) -> list:
    return [(False, 0) if value is None else (True, _orderable(value)) for value in row]


def _orderable(value):
    return repr(value) if isinstance(value, (dict, list)) else value
