"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os

import pytest

from quarry.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    return build_session("local[8]", shuffle_partitions=8, app_name="quarry-tests",
                         extra={"spark.driver.memory": "8g"})


@pytest.fixture(scope="session")
def tables() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return os.path.join(data_root(), "sf0.1")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    return os.path.join(data_root(), "odd")
