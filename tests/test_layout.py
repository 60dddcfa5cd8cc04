"""Bucket counts follow the data's size alone."""

from __future__ import annotations

import os

from wharf.jobs.common import BUCKET_BYTES, key_buckets
from wharf.sources import warehouse
from wharf.sources.parquet import ParquetSource


def test_size_bytes_sums_the_parquet_files(spark, small):
    got = ParquetSource(small).size_bytes(spark, "address")
    assert got == os.path.getsize(os.path.join(small, "address.parquet"))


def test_bucket_count_from_size(spark):
    limit = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert key_buckets(spark, "k", size_bytes=0).count == 1
    assert key_buckets(spark, "k", size_bytes=BUCKET_BYTES + 1).count == 2
    assert key_buckets(spark, "k", size_bytes=BUCKET_BYTES * 10_000).count == 10_000
    assert key_buckets(spark, "a", "b").columns == ("a", "b") and key_buckets(spark, "a").count == limit


def test_bucketed_load_writes_one_file_per_bucket(spark, db):
    rows = spark.range(1000).withColumnRenamed("id", "k").repartition(20)
    warehouse.load(rows, f"{db}.bucketed", "errorifexists", warehouse.Buckets(4, ("k",)))
    assert len(spark.table(f"{db}.bucketed").inputFiles()) == 4
