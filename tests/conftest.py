"""Shared fixtures: one local Spark session and the folder of the small test tables."""

from __future__ import annotations

import os

import pytest

from canopy.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("spark")
    session = local_session(
        cores=4,
        app="canopy-tests",
        extra={
            "spark.sql.warehouse.dir": str(work / "warehouse"),
            "spark.checkpoint.dir": str(work / "checkpoints"),
            "spark.driver.memory": "4g",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    """The smallest scale of the Parquet test tables (``$TEST_DATA_DIR/sf0.001``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
