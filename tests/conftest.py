"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from studiobook.session import local_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session("studiobook-tests", cores=4, shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sb-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_root() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return os.path.join(data_dir(), "odd")
