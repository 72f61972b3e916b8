"""Shared fixtures: a local Spark session and the folder of test tables.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table
sets comes from the TEST_DATA_DIR environment variable."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from lakelens.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    builder = SparkSession.builder.master("local[4]").appName("lakelens-tests")
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": "8",
                       "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))}.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
