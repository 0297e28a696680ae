"""Shared session and file fixtures for the training-data operator tests."""

import os
from pathlib import Path

import pytest

from millrace.llm.corpus import BUCKET_BYTES_SETTING
from millrace.session import session_settings


@pytest.fixture
def many_buckets(spark):
    """Yield a session with a small bucket size, so even a tiny corpus spans several buckets and shards."""
    with session_settings(spark, {BUCKET_BYTES_SETTING: "20000"}):
        yield spark


@pytest.fixture(params=["small sides", "large sides"])
def either_plan(request, many_buckets):
    """Run the test with both the broadcast plan for small side tables and the salted plan for any size."""
    if request.param == "large sides":
        request.getfixturevalue("hostile_session")
    return many_buckets


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])
