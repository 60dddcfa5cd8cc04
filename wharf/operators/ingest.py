"""Whole-schema ingestion: copy every routed source table into the warehouse.

The column catalog decides which tables exist, their column order and which
columns are binary. Only that metadata (one entry per column of the schema)
reaches the driver; rows go from the source through the executors straight
into Parquet. Each table is published through a stage, so a table under its
final name is always complete and a rerun can tell finished tables from
unfinished ones. Tables are written by a few concurrent Spark jobs, which
keeps a large cluster busy when many tables are small.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions.binary import binary_as_hex, is_binary_type, is_blob_type, is_varbinary_type
from wharf.plans.catalog import in_schema, integer_primary_keys, route_expr
from wharf.sources import warehouse

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("route", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("converted_columns", T.ArrayType(T.StringType())),
        T.StructField("status", T.StringType()),
    ]
)


@dataclass
class TablePlan:
    """How one source table is copied: its route and its columns in catalog order."""

    table_name: str
    route: str
    columns: list[tuple[str, bool]] = field(default_factory=list)

    @property
    def target(self) -> str:
        return self.table_name.lower()


def plan_schema(catalog: DataFrame, schema: str, routes: Iterable[str] | None = None) -> list[TablePlan]:
    """Per table of ``schema``: route and (column, is_binary) pairs by ordinal position.

    One aggregation over the schema's catalog rows; only its result (one row
    per table) reaches the driver.
    """
    per_table = (
        in_schema(catalog, schema)
        .groupBy("table_schema", "table_name")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("ordinal_position", "column_name", is_binary_type("data_type").alias("is_binary")))
            ).alias("columns"),
            F.max(is_blob_type("data_type").cast("int")).alias("has_blob"),
            F.max(is_varbinary_type("data_type").cast("int")).alias("has_varbinary"),
        )
        .select("table_name", "columns", route_expr(F.col("has_blob") == 1, F.col("has_varbinary") == 1).alias("route"))
    )
    wanted = set(routes) if routes is not None else None
    plans = []
    for r in per_table.collect():
        if wanted is not None and r["route"] not in wanted:
            continue
        plans.append(TablePlan(r["table_name"], r["route"], [(c["column_name"], bool(c["is_binary"])) for c in r["columns"]]))
    return sorted(plans, key=lambda p: p.table_name)


def conversion_frame(
    source_df: DataFrame, plan: TablePlan, source_timezone: str | None = None
) -> tuple[DataFrame, list[str]]:
    """Select the catalog's columns in catalog order (matched case-insensitively),
    named in lower case, with binary columns as hexadecimal text.

    A column is converted when the catalog declares a binary type or the
    source delivers bytes. With ``source_timezone``, wall-clock timestamps
    (TIMESTAMP_NTZ) are read as local times of that zone and stored as UTC
    wall-clock times. Returns the frame and the converted binary column names.
    """
    by_lower = {f.name.lower(): f for f in source_df.schema.fields}
    exprs, converted = [], []
    for name, declared_binary in plan.columns:
        f = by_lower.get(name.lower())
        if f is None:
            raise KeyError(f"source table {plan.table_name} has no column {name}")
        target = name.lower()
        if declared_binary or isinstance(f.dataType, T.BinaryType):
            exprs.append(binary_as_hex(F.col(f"`{f.name}`")).alias(target))
            converted.append(target)
        elif source_timezone is not None and isinstance(f.dataType, T.TimestampNTZType):
            exprs.append(F.convert_timezone(F.lit(source_timezone), F.lit("UTC"), F.col(f"`{f.name}`")).alias(target))
        else:
            exprs.append(F.col(f"`{f.name}`").alias(target))
    return source_df.select(*exprs), sorted(converted)


def ingest_schema(
    spark: SparkSession,
    source,
    catalog: DataFrame,
    schema: str,
    database: str,
    routes: Sequence[str] | None = None,
    resume: bool = True,
    max_parallel: int = 8,
    database_location: str | None = None,
    read_partitions: int = 1,
    source_timezone: str | None = None,
) -> DataFrame:
    """Copy the tables of ``schema`` (optionally only some routes) into ``database``.

    ``source`` has ``read(spark, table)``. With ``read_partitions`` above 1 and a
    source that also offers ``read_parallel(spark, table, column, partitions)``
    (a JDBC source), tables whose primary key is a single integer column
    (from the catalog) are read as that many key ranges in parallel; others
    are read by one reader. ``source_timezone`` names the zone in which the
    source keeps its wall-clock timestamps; they are stored as UTC. Every
    table is written once under its lower-case name. With ``resume`` a table already published by an earlier
    run is kept as it is and reported with its recorded row count, and an
    unfinished stage left by an interrupted run is discarded and rebuilt;
    without it an existing table is an error. Any failing table fails the
    whole call, after the other tables have finished.

    Returns one row per table: table_name, route, row_count, converted_columns
    and status ('loaded' or 'kept').
    """
    warehouse.create_database(spark, database, database_location)
    plans = plan_schema(catalog, schema, routes)
    parallel = getattr(source, "read_parallel", None) if read_partitions > 1 else None
    split_keys = (
        {r["table_name"]: r["key_column"] for r in integer_primary_keys(catalog, schema).collect()} if parallel else {}
    )

    def read(plan: TablePlan) -> DataFrame:
        key = split_keys.get(plan.table_name)
        if parallel is not None and key is not None:
            return parallel(spark, plan.table_name, key, read_partitions)
        return source.read(spark, plan.table_name)

    def run(plan: TablePlan):
        name = f"{database}.{plan.target}"
        frame, converted = conversion_frame(read(plan), plan, source_timezone)
        warehouse.recover(spark, name)
        if warehouse.table_exists(spark, name):
            if not resume:
                raise RuntimeError(f"{name} already exists")
            props = warehouse.table_properties(spark, name)
            count = int(props[warehouse.ROW_COUNT]) if warehouse.ROW_COUNT in props else spark.table(name).count()
            return (plan.target, plan.route, count, converted, "kept")
        count = warehouse.publish_new(spark, frame, name)
        log.info("loaded %s (%s route, %d rows)", name, plan.route, count)
        return (plan.target, plan.route, count, converted, "loaded")

    results, errors = [], []
    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        futures = {pool.submit(run, p): p for p in plans}
        for fut, plan in futures.items():
            try:
                results.append(fut.result())
            except Exception as exc:  # collected and re-raised below
                errors.append((plan.table_name, exc))
    if errors:
        names = ", ".join(t for t, _ in errors)
        raise RuntimeError(f"ingestion failed for: {names}") from errors[0][1]
    return spark.createDataFrame(sorted(results), SUMMARY_SCHEMA)
