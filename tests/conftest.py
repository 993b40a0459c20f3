"""Shared fixtures: one local Spark session with its own checkpoint folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from strata.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(tempfile.mkdtemp(prefix="strata-tests-"), master="local[4]", shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="strata-case-")
