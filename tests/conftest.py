"""Shared fixtures: one local Spark session, the test-data folders, and a
DuckDB runner for the reference SQL kept beside each job."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .appName("churnlab-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "8g"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="churnlab-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return f"{DATA_ROOT}/sf0.01"


@pytest.fixture(scope="session")
def sf0001():
    return f"{DATA_ROOT}/sf0.001"


@pytest.fixture(scope="session")
def odd():
    return f"{DATA_ROOT}/odd"
