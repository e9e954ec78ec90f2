"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os

import pytest

from shelfcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", shuffle_partitions=8, app_name="shelfcast-tests")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]
