"""Shared fixtures: one local Spark session and the folder of input tables.

The input folder comes from the TEST_DATA_DIR environment variable (the
folder holding sf0.001, sf0.01 and sf0.1); tests that read tables are skipped
when it is unset.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from estateflow.session import build_session


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "estateflow-tests", master="local[4]", shuffle_partitions=8,
        extra={"spark.estateflow.warehouse.dir": f"{scratch}/warehouse",
               "spark.checkpoint.dir": f"{scratch}/checkpoints",
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """The smallest scale of the input tables."""
    return str(_data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    path = _data_root() / "odd"
    if not path.exists():
        pytest.skip("no odd-rows copy of the tables next to TEST_DATA_DIR")
    return str(path)
