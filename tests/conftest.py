"""Shared fixtures: one local Spark session per test run and small table sets."""

from __future__ import annotations

import os
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from fundlens.session import RECOMMENDED_CONF
from fundlens.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("fundlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="fundlens-test-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tables(spark):
    """Build a table namespace from row lists; tables not given are empty."""

    def build(**rows):
        frames = {
            name: spark.createDataFrame(rows.get(name, []), schema)
            for name, schema in SCHEMAS.items()
        }
        return SimpleNamespace(**frames)

    return build
