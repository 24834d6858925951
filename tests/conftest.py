"""Shared fixtures: one local session, the table folders, a DuckDB oracle."""

from __future__ import annotations

import os
import tempfile

import pytest

from moodlake.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="moodlake-test-")
    session = build_session(
        "moodlake-tests", master="local[8]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
               "spark.sql.warehouse.dir": f"{scratch}/warehouse",
               "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
