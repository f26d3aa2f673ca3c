"""Shared fixtures: one local Spark session with a fresh shared work folder, and the test tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_dir() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    from spinlog.session import build_session

    work = tempfile.mkdtemp(prefix="spinlog-tests-")
    session = build_session(master="local[*]", app="spinlog-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": work, "spark.sql.session.timeZone": "UTC",
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{work}/rdd")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = data_dir().parent / "odd" if not (data_dir() / "odd").exists() else data_dir() / "odd"
    return str(path)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
