"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets is
taken from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marquee-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("marquee-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        # A zone far from UTC, on a half hour, so any job that silently uses
        # the session zone instead of the UTC calendar is caught.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="marquee-test-")
