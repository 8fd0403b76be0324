"""Shared fixtures: one local Spark session and the smallest tables."""

from __future__ import annotations

import tempfile

import pytest
from data_tables import data_dir, duck_views

from railstar.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="railstar-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="railstar-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def duck_small(small_dir):
    return duck_views(small_dir)
