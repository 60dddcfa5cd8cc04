"""Checks after a warehouse build: row counts and key sums, schemas, binary round trip.

Each check reads each table once per side and unions the per-table results,
so a whole schema is checked by one Spark job. Only catalog metadata and
table schemas are handled on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions.binary import content_key, is_binary_type
from wharf.operators.combine import rows_per_column, union_all
from wharf.plans.catalog import in_schema, primary_keys
from wharf.sources import warehouse


def _col(df: DataFrame, name: str):
    for f in df.schema.fields:
        if f.name.lower() == name.lower():
            return F.col(f"`{f.name}`")
    raise KeyError(f"no column {name}")


def _tables(catalog: DataFrame, schema: str) -> list[str]:
    return sorted(r["table_name"] for r in in_schema(catalog, schema).select("table_name").distinct().collect())


def _keys(catalog: DataFrame, schema: str) -> dict[str, tuple[str, bool]]:
    return {r["table_name"]: (r["key_column"], r["is_integer"]) for r in primary_keys(catalog, schema).collect()}


def ingest_reconciliation(spark: SparkSession, source, catalog: DataFrame, schema: str, database: str) -> DataFrame:
    """Per table: rows and exact integer-key sums of source and warehouse, and whether they match."""
    keys = _keys(catalog, schema)
    parts = []
    for table in _tables(catalog, schema):
        key, is_int = keys.get(table, (None, False))
        for side, df in (("source", source.read(spark, table)), ("warehouse", spark.table(f"{database}.{table.lower()}"))):
            key_sum = F.sum(_col(df, key).cast("decimal(38,0)")) if key and is_int else F.lit(None)
            parts.append(
                df.agg(F.count(F.lit(1)).alias("n"), key_sum.cast("decimal(38,0)").alias("s")).select(
                    F.lit(table.lower()).alias("table_name"), F.lit(side).alias("side"), "n", "s"
                )
            )
    both = union_all(parts).groupBy("table_name").agg(
        F.max(F.when(F.col("side") == "source", F.col("n"))).cast("long").alias("source_rows"),
        F.max(F.when(F.col("side") == "warehouse", F.col("n"))).cast("long").alias("warehouse_rows"),
        F.max(F.when(F.col("side") == "source", F.col("s"))).alias("source_key_sum"),
        F.max(F.when(F.col("side") == "warehouse", F.col("s"))).alias("warehouse_key_sum"),
    )
    return both.withColumn(
        "matches",
        (F.col("source_rows") == F.col("warehouse_rows")) & F.col("source_key_sum").eqNullSafe(F.col("warehouse_key_sum")),
    )


def schema_conformance_check(spark: SparkSession, catalog: DataFrame, schema: str, database: str) -> DataFrame:
    """Compare each warehouse table's columns with the catalog: presence, position, conversion."""
    cat = in_schema(catalog, schema).select(
        F.lower("table_name").alias("table_name"),
        F.lower("column_name").alias("column_name"),
        F.col("ordinal_position").cast("int").alias("catalog_position"),
        is_binary_type("data_type").alias("is_binary"),
    )
    wh_rows = []
    for table in _tables(catalog, schema):
        name = f"{database}.{table.lower()}"
        if not warehouse.table_exists(spark, name):
            continue
        for pos, f in enumerate(spark.table(name).schema.fields, start=1):
            wh_rows.append((table.lower(), f.name.lower(), pos, f.dataType.simpleString()))
    wh_schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("warehouse_position", T.IntegerType()),
            T.StructField("warehouse_type", T.StringType()),
        ]
    )
    wh = spark.createDataFrame(wh_rows, wh_schema)
    joined = cat.join(wh, ["table_name", "column_name"], "full")
    status = (
        F.when(F.col("warehouse_position").isNull(), F.lit("missing"))
        .when(F.col("catalog_position").isNull(), F.lit("extra"))
        .when(F.col("is_binary") & (F.col("warehouse_type") != "string"), F.lit("not_converted"))
        .when(F.col("catalog_position") != F.col("warehouse_position"), F.lit("moved"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "table_name", "column_name", "catalog_position", "warehouse_position", "warehouse_type", status.alias("status")
    )


def binary_roundtrip_check(spark: SparkSession, source, catalog: DataFrame, schema: str, database: str) -> DataFrame:
    """Per binary column: non-NULL source values and values that did not survive.

    Source and warehouse rows are paired by the table's declared primary key,
    or by all non-binary columns where none is declared. Both sides are
    reduced to :func:`content_key` of the bytes before the join (the decoded
    text on the warehouse side), so blobs are never shuffled whole. A value
    fails when the decoded text differs from the source bytes, when exactly
    one side is NULL, or when the source row has no warehouse partner.
    """
    bin_rows = in_schema(catalog, schema).filter(is_binary_type("data_type")).groupBy("table_name").agg(
        F.array_sort(F.collect_list(F.struct("ordinal_position", "column_name"))).alias("cols")
    )
    binary_cols = {r["table_name"]: [c["column_name"] for c in r["cols"]] for r in bin_rows.collect()}
    declared = in_schema(catalog, schema).filter("column_key = 'PRI'").groupBy("table_name").agg(F.collect_list("column_name").alias("names"))
    keys = {r["table_name"]: r["names"] for r in declared.collect()}
    parts = []
    for table in sorted(binary_cols):
        cols = binary_cols[table]
        src_df = source.read(spark, table)
        wh_df = spark.table(f"{database}.{table.lower()}")
        lowered = {c.lower() for c in cols}
        key_names = keys.get(table) or [f.name for f in src_df.schema.fields if f.name.lower() not in lowered]
        stored_keys = [F.unhex(_col(wh_df, k)) if k.lower() in lowered else _col(wh_df, k) for k in key_names]
        src = src_df.select(
            *[_col(src_df, k).alias(f"_k{i}") for i, k in enumerate(key_names)],
            *[content_key(_col(src_df, c)).alias(f"_s{j}") for j, c in enumerate(cols)],
        )
        wh = wh_df.select(
            *[k.alias(f"_k{i}") for i, k in enumerate(stored_keys)],
            F.lit(True).alias("_present"),
            *[content_key(F.unhex(_col(wh_df, c))).alias(f"_w{j}") for j, c in enumerate(cols)],
            *[_col(wh_df, c).isNull().alias(f"_wn{j}") for j, c in enumerate(cols)],
        )
        cond = None
        for i in range(len(key_names)):
            c = src[f"_k{i}"].eqNullSafe(wh[f"_k{i}"])
            cond = c if cond is None else cond & c
        joined = src.join(wh, cond, "left")
        aggs = []
        for j, c in enumerate(cols):
            s, w, wn = F.col(f"_s{j}"), F.col(f"_w{j}"), F.col(f"_wn{j}")
            missing = F.col("_present").isNull()
            one_null = s.isNull() != wn
            differs = s.isNotNull() & ~wn & ~s.eqNullSafe(w)
            aggs += [
                F.count(s).cast("long").alias(f"{c.lower()}__n_values"),
                F.count(F.when(missing | one_null | differs, 1)).cast("long").alias(f"{c.lower()}__n_mismatch"),
            ]
        parts.append(
            rows_per_column(joined.agg(*aggs), [c.lower() for c in cols], ["n_values", "n_mismatch"], {"table_name": F.lit(table.lower())})
        )
    return union_all(parts)


def table_differences(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows of each side and keys whose rows differ (or exist on one side only).

    A full outer join on the keys with NULL-safe comparison of every other
    column; both sides are aggregated in the same job.
    """
    others = [c for c in left.columns if c not in keys]
    l = left.select(*keys, F.struct(*others).alias("_l"), F.lit(1).alias("_lp"))
    r = right.select(*keys, F.struct(*others).alias("_r"), F.lit(1).alias("_rp"))
    joined = l.join(r, keys, "full")
    differs = F.col("_lp").isNull() | F.col("_rp").isNull() | ~F.col("_l").eqNullSafe(F.col("_r"))
    return joined.agg(
        F.count("_lp").cast("long").alias("n_first"),
        F.count("_rp").cast("long").alias("n_second"),
        F.count(F.when(differs, 1)).cast("long").alias("n_differing"),
    )


def storage_report(spark: SparkSession, tables: list[str]) -> DataFrame:
    """Rows, data files and bytes on disk of warehouse tables.

    File paths and sizes come from Parquet's hidden ``_metadata`` column, so
    the report is computed by the executors from the files themselves; only
    the small per-file summary is aggregated.
    """
    parts = []
    for name in tables:
        files = (
            spark.table(name)
            .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
            .groupBy("path")
            .agg(F.count(F.lit(1)).alias("n"), F.first("size").alias("size"))
        )
        parts.append(
            files.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
                F.count(F.lit(1)).cast("long").alias("n_files"),
                F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes"),
            ).select(F.lit(name.split(".")[-1]).alias("table_name"), "row_count", "n_files", "bytes")
        )
    return union_all(parts)
