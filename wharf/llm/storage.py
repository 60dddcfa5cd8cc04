"""Cutting the lineage of intermediate results in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wharf.session import run_token, scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    The copy outlives the executors that made it, so later stages never
    repeat the work above it.
    """
    context = df.sparkSession.sparkContext
    folder = scratch_dir(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """:func:`materialize` for large results: a compressed Parquet table below the same folder."""
    path = f"{scratch_dir(df.sparkSession)}/kept-{run_token()}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
