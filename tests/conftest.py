"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding the dataset scales (sf0.001, sf0.01, sf0.1) and the small ``odd``
copy with nulls, repeated rows and repeated keys comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from kinrate.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]", app_name="kinrate-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="kinrate-tests-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
