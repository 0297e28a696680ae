"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from millrace.operators.joins import MAX_BROADCAST_SETTING
from millrace.operators.skew import MIN_HOT_ROWS_SETTING
from millrace.session import get_or_create_session, session_settings
from millrace.workspace import Workspace
from tests.hostile import TableGenerator, write_tables
from tests.support import physical_plan

DEFAULT_TABLE_SETS = ["sf0.001", "hostile"]

# Split every hot key, disable broadcast joins, and use a time zone whose days differ from UTC days.
HOSTILE_SETTINGS = {
    MIN_HOT_ROWS_SETTING: "1",
    MAX_BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="a folder in TEST_DATA_DIR, or 'hostile' or 'empty'; may be given several times",
    )
    parser.addoption(
        "--seed", type=int, default=1, help="the seed of the hostile tables"
    )


def pytest_generate_tests(metafunc):
    if "table_set" in metafunc.fixturenames:
        metafunc.parametrize(
            "table_set", metafunc.config.getoption("tables") or DEFAULT_TABLE_SETS
        )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_or_create_session("millrace-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def work(spark, tmp_path):
    return Workspace.at(spark, str(tmp_path / "work"))


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write in the test, including intermediate writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def hostile_session(spark):
    with session_settings(spark, HOSTILE_SETTINGS):
        yield spark


@pytest.fixture(scope="session")
def hostile_tables(spark, pytestconfig):
    return TableGenerator(pytestconfig.getoption("seed")).all()


@pytest.fixture(scope="session")
def hostile_dir(hostile_tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("hostile"), hostile_tables)


@pytest.fixture(scope="session")
def empty_dir(hostile_tables, tmp_path_factory):
    empty_tables = {name: table.slice(0, 0) for name, table in hostile_tables.items()}
    return write_tables(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def data_dir(request, table_set):
    """Return the dataset directory, parametrized over the selected table sets."""
    if table_set == "hostile":
        request.getfixturevalue("hostile_session")
    if table_set in ("hostile", "empty"):
        return request.getfixturevalue(f"{table_set}_dir")
    return request.getfixturevalue("data_root") / table_set
