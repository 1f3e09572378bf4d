"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from kairos.session import build_session
from sqlcheck import data_root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="kairos-tests-")
    session = build_session(
        "kairos-tests", master="local[4]", shuffle_partitions=8,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        extra={"spark.driver.memory": "4g", "spark.sql.warehouse.dir": os.path.join(scratch, "wh")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return os.path.join(data_root(), "sf0.01")
