"""Shared fixtures: one local Spark session and helpers that write small
export tables, built in the tests, to a scratch folder."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import SparkSession

from menulytics.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    session = (SparkSession.builder.master("local[4]").appName("menulytics-tests")
               .config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC").config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", checkpoints).getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding the sample data sets (sf0.001, sf0.01, sf0.1, odd)."""
    return os.environ["TEST_DATA_DIR"]


def write_exports(spark: SparkSession, folder: str, **tables: list[tuple]) -> str:
    """Write the given rows as export tables (every table exists, empty when
    not given) and return the folder."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)
