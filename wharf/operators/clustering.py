"""Fact tables laid out so that filters on any of several columns skip most files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.session import scratch_dir
from wharf.sources import warehouse


def position(df: DataFrame, column: str) -> Column:
    """Where a row stands in the order of a number or time column, rows of equal value next to each other."""
    value = F.col(column)
    if isinstance(df.schema[column].dataType, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        day = F.unix_date(F.to_date(value)) * F.lit(86_400).cast("long")
        value = day if isinstance(df.schema[column].dataType, T.DateType) else day + F.hour(value) * 3600 + F.minute(value) * 60 + F.second(value)
    spread = F.pmod(F.xxhash64(F.lit(column), *(f"`{c}`" for c in df.columns)), F.lit(1 << 20)) / float(1 << 20)
    return value.cast("double") + spread


def with_cells(df: DataFrame, columns: Sequence[str], cuts: int) -> DataFrame:
    """Add ``_cell``: rows are cut into ``cuts`` equal parts by the first column, each of these by the next, and so on.

    Every cell holds about the same number of rows, however skewed or related the
    columns are: a part is cut where its own rows call for it, and a frequent value
    may be divided. Rows with a null are dealt over the parts, as they widen no
    range. Only the points at which to cut, a few for each cell, leave the tasks.
    """
    df = df.withColumn("_cell", F.lit(0))
    shares = [i / cuts for i in range(1, cuts)]
    for column in columns:
        df = df.withColumn("_position", position(df.drop("_cell"), column))
        points = df.groupBy("_cell").agg(F.percentile_approx("_position", shares, 10_000).alias("_points"))
        points = points.select(F.col("_cell").alias("_own"), "_points")
        anywhere = F.pmod(F.xxhash64(*(f"`{c}`" for c in df.columns)), F.lit(cuts))
        part = F.when(F.col("_position").isNull(), anywhere).otherwise(F.size(F.filter("_points", lambda p: p < F.col("_position"))))
        # At most cuts ** len(columns) rows, so they can go to every task.
        placed = df.join(F.broadcast(points), F.col("_cell") == F.col("_own"))
        df = placed.withColumn("_cell", (F.col("_cell") * cuts + part).cast("int")).drop("_position", "_own", "_points")
    return df


def write_clustered(spark: SparkSession, df: DataFrame, table: str, columns: Sequence[str], cuts: int = 4) -> None:
    """Store ``df`` as a new table of at most ``cuts ** len(columns)`` files, one per cell (:func:`with_cells`).

    A filter on one of the columns then reads about one file in ``cuts``, by the
    statistics that Parquet keeps. The rows are computed once.
    """
    scratch_dir(spark)
    cells = with_cells(df.checkpoint(), columns, cuts)
    warehouse.publish_new(spark, cells.repartitionById(cuts ** len(columns), F.col("_cell")).drop("_cell"), table)


def file_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per data file: ``file_no``, ``n_rows`` and the least and greatest value of each column."""
    bounds = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("min", F.min), ("max", F.max))]
    files = df.select(F.col("_metadata.file_path").alias("_file"), *columns).groupBy("_file").agg(F.count("*").alias("n_rows"), *bounds)
    return files.withColumn("file_no", F.row_number().over(Window.orderBy("_file"))).select(
        "file_no", "n_rows", *(f"{name}_{c}" for c in columns for name in ("min", "max"))
    )
