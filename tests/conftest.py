"""Shared fixtures: one local Spark session and the test-data folder.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and, when present, ``odd``: a small copy with nulls, replays and
repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from changeflow.session import get_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="changeflow-tests-")
    session = get_session(
        "changeflow-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": scratch,
              "spark.sql.streaming.checkpointLocation": scratch + "/streams"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"
