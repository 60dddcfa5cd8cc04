"""Parameters and helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.session import run_token, scratch_dir
from wharf.sources import warehouse
from wharf.sources.parquet import ParquetSource

# Source schema described by the column catalog.
SCHEMA = "shop"
# Fixed run time used by the dimension jobs, so their output is repeatable.
AS_OF = "2025-06-01 00:00:00"
# The address change feed: key, ordering of competing changes, change id.
ADDRESS_KEY = "addressid"
CHANGE_ORDER = ["modifieddate", "loaded_at", "change_id"]
CHANGE_ID = "change_id"
# Columns the address dimension declares NOT NULL.
ADDRESS_REQUIRED = ["addressline1", "city", "stateprovinceid", "postalcode", "rowguid", "modifieddate"]


def source(folder: str) -> ParquetSource:
    return ParquetSource(folder)


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return source(folder).columns(spark)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return source(folder).read(spark, table)


# Target size of one bucket of a dimension, in Parquet bytes.
BUCKET_BYTES = 128 * 1024 * 1024


def key_buckets(spark: SparkSession, *keys: str, size_bytes: int | None = None) -> warehouse.Buckets:
    """Bucket layout for a dimension keyed by ``keys``.

    With the table's size, one bucket per ``BUCKET_BYTES``, at least one and
    without an upper limit of our own (beyond Spark's own limit on buckets the
    load fails); without it, one bucket per shuffle partition.
    """
    if size_bytes is None:
        count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    else:
        count = max(1, -(-size_bytes // BUCKET_BYTES))
    return warehouse.Buckets(count, tuple(keys))


def table_buckets(spark: SparkSession, folder: str, table: str, *keys: str) -> warehouse.Buckets:
    """:func:`key_buckets` sized from the table's files in ``folder``."""
    return key_buckets(spark, *keys, size_bytes=source(folder).size_bytes(spark, table))


def run_database(spark: SparkSession, purpose: str) -> str:
    """Create a fresh database for one run below the shared checkpoint folder."""
    name = f"{purpose}_{run_token()}"
    warehouse.create_database(spark, name, f"{scratch_dir(spark)}/warehouse/{name}.db")
    return name
