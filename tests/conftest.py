"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def stored_tables(spark, database: str) -> set[str]:
    """Names of the catalog tables of a database (temporary views excluded)."""
    return {t.name for t in spark.catalog.listTables(database) if not t.isTemporary}


def data_folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("wharf-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def db(spark):
    """A fresh database for one test."""
    from wharf.jobs.common import run_database

    return run_database(spark, "t")


@pytest.fixture(scope="session")
def small():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_folder("odd")


@pytest.fixture(scope="session")
def medium():
    return data_folder("sf0.01")
