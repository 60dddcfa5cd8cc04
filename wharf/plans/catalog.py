"""Analyses of the source column catalog (information_schema.columns layout).

A table is identified by schema and name together, so a same-named table in
another schema never influences its route. Binary columns are found by the
base type name (``data_type``), never by column name or by text that merely
mentions a binary type (such as an enum value).

Route of a table, in order of precedence:
    blob       it has a tinyblob/blob/mediumblob/longblob column
    varbinary  otherwise, it has a varbinary column
    plain      otherwise (fixed binary(n) alone is plain)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.functions.binary import base_type, is_binary_type, is_blob_type, is_varbinary_type

TABLE_KEY = ["table_schema", "table_name"]
INTEGER_TYPES = ("tinyint", "smallint", "mediumint", "int", "integer", "bigint")


def in_schema(catalog: DataFrame, schema: str | None) -> DataFrame:
    """Rows of one schema, matched exactly (case-sensitive); all rows for None."""
    return catalog if schema is None else catalog.filter(F.col("table_schema") == F.lit(schema))


def route_expr(has_blob: Column, has_varbinary: Column) -> Column:
    return F.when(has_blob, F.lit("blob")).when(has_varbinary, F.lit("varbinary")).otherwise(F.lit("plain"))


def table_routes(catalog: DataFrame, schema: str | None = None) -> DataFrame:
    """One row per (table_schema, table_name) with its import route and binary column count."""
    return (
        in_schema(catalog, schema)
        .groupBy(*TABLE_KEY)
        .agg(
            F.max(is_blob_type("data_type").cast("int")).alias("has_blob"),
            F.max(is_varbinary_type("data_type").cast("int")).alias("has_varbinary"),
            F.sum(is_binary_type("data_type").cast("long")).alias("n_binary_columns"),
            F.count(F.lit(1)).alias("n_columns"),
        )
        .select(
            *TABLE_KEY,
            route_expr(F.col("has_blob") == 1, F.col("has_varbinary") == 1).alias("route"),
            "n_binary_columns",
            "n_columns",
        )
    )


def classify_table_routes(catalog: DataFrame, schema: str | None = None) -> DataFrame:
    return table_routes(catalog, schema).select(*TABLE_KEY, "route")


def find_varbinary_tables(catalog: DataFrame, schema: str | None = None) -> DataFrame:
    """Tables with at least one varbinary column (whatever else they hold)."""
    return (
        in_schema(catalog, schema)
        .filter(is_varbinary_type("data_type"))
        .select(*TABLE_KEY)
        .distinct()
    )


def find_plain_tables(catalog: DataFrame, schema: str | None = None) -> DataFrame:
    """Tables with neither a varbinary nor a blob-family column."""
    return table_routes(catalog, schema).filter(F.col("route") == "plain").select(*TABLE_KEY)


def binary_column_inventory(catalog: DataFrame, schema: str | None = None) -> DataFrame:
    """Every binary column, with its lower-cased base type."""
    return (
        in_schema(catalog, schema)
        .filter(is_binary_type("data_type"))
        .select(*TABLE_KEY, "column_name", "ordinal_position", base_type("data_type").alias("data_type"))
    )


def catalog_route_summary(catalog: DataFrame) -> DataFrame:
    """Per schema: tables by route, catalog rows and binary columns.

    Two aggregation levels (table, then schema), each combined map-side, so a
    schema with very many tables is never gathered into one task unreduced.
    """
    per_table = table_routes(catalog)
    return per_table.groupBy("table_schema").agg(
        F.count(F.lit(1)).alias("n_tables"),
        F.count(F.when(F.col("route") == "plain", 1)).alias("n_plain"),
        F.count(F.when(F.col("route") == "varbinary", 1)).alias("n_varbinary"),
        F.count(F.when(F.col("route") == "blob", 1)).alias("n_blob"),
        F.sum("n_columns").cast("long").alias("n_columns"),
        F.sum("n_binary_columns").cast("long").alias("n_binary_columns"),
    )


def catalog_name_collisions(catalog: DataFrame) -> DataFrame:
    """Table names found in several schemas with different routes."""
    return (
        table_routes(catalog)
        .groupBy("table_name")
        .agg(
            F.countDistinct("table_schema").alias("n_schemas"),
            F.array_sort(F.collect_set("route")).alias("routes"),
        )
        .filter((F.col("n_schemas") >= 2) & (F.size("routes") >= 2))
    )


def _decimal_target(column_type: Column) -> Column:
    prec = F.regexp_extract(column_type, r"\(\s*(\d+)", 1)
    scale = F.regexp_extract(column_type, r",\s*(\d+)\s*\)", 1)
    prec = F.when(prec == "", F.lit("10")).otherwise(prec)
    scale = F.when(scale == "", F.lit("0")).otherwise(scale)
    exact = F.concat(F.lit("decimal("), prec, F.lit(","), scale, F.lit(")"))
    # Spark's decimals end at 38 digits; wider ones stay exact as text.
    return F.when(prec.cast("int") > 38, F.lit("string")).otherwise(exact)


def target_type_expr(data_type: Column, column_type: Column) -> Column:
    """Spark type that a JDBC import gives a MySQL column (without overrides).

    Unsigned integers widen to the next type that holds their range;
    bit(1) is boolean, wider bit fields are integers; text-like types,
    enums, sets and JSON are strings; datetime is a wall-clock TIMESTAMP_NTZ.
    """
    t = base_type(data_type)
    full = F.lower(column_type)
    unsigned = full.contains("unsigned")
    bit_width = F.regexp_extract(full, r"bit\((\d+)\)", 1)
    return (
        F.when(is_binary_type(data_type), F.lit("binary"))
        .when(t == "tinyint", F.when(unsigned, F.lit("smallint")).otherwise(F.lit("tinyint")))
        .when(t == "smallint", F.when(unsigned, F.lit("int")).otherwise(F.lit("smallint")))
        .when(t.isin("mediumint", "int", "integer"), F.when(unsigned & t.isin("int", "integer"), F.lit("bigint")).otherwise(F.lit("int")))
        .when(t == "bigint", F.when(unsigned, F.lit("decimal(20,0)")).otherwise(F.lit("bigint")))
        .when(t.isin("decimal", "numeric"), _decimal_target(full))
        .when(t == "float", F.lit("float"))
        .when(t.isin("double", "real"), F.lit("double"))
        .when(t == "bit", F.when((bit_width == "") | (bit_width == "1"), F.lit("boolean")).otherwise(F.lit("bigint")))
        .when(t == "year", F.lit("int"))
        .when(t == "date", F.lit("date"))
        .when(t == "datetime", F.lit("timestamp_ntz"))
        .when(t == "timestamp", F.lit("timestamp"))
        .otherwise(F.lit("string"))
    )


def column_type_plan(catalog: DataFrame, schema: str | None = None) -> DataFrame:
    """Warehouse type of every source column; binary columns are overridden to text."""
    overridden = is_binary_type("data_type")
    return in_schema(catalog, schema).select(
        *TABLE_KEY,
        "column_name",
        "ordinal_position",
        F.col("column_type").alias("source_type"),
        overridden.alias("overridden"),
        F.when(overridden, F.lit("string"))
        .otherwise(target_type_expr(F.col("data_type"), F.col("column_type")))
        .alias("target_type"),
    )


def integer_primary_keys(catalog: DataFrame, schema: str) -> DataFrame:
    """Tables whose primary key is exactly one integer column: (table_name, key_column)."""
    pri = in_schema(catalog, schema).filter(F.col("column_key") == "PRI")
    return (
        pri.groupBy("table_name")
        .agg(
            F.count(F.lit(1)).alias("n_key_columns"),
            F.first("column_name").alias("key_column"),
            F.first(base_type("data_type")).alias("key_type"),
        )
        .filter((F.col("n_key_columns") == 1) & F.col("key_type").isin(*INTEGER_TYPES))
        .select("table_name", "key_column")
    )


def primary_keys(catalog: DataFrame, schema: str) -> DataFrame:
    """Primary key of every table of a schema: (table_name, key_column, is_integer) for
    single-column keys; tables with composite keys are absent."""
    pri = in_schema(catalog, schema).filter(F.col("column_key") == "PRI")
    return (
        pri.groupBy("table_name")
        .agg(
            F.count(F.lit(1)).alias("n_key_columns"),
            F.first("column_name").alias("key_column"),
            F.first(base_type("data_type")).alias("key_type"),
        )
        .filter(F.col("n_key_columns") == 1)
        .select("table_name", "key_column", F.col("key_type").isin(*INTEGER_TYPES).alias("is_integer"))
    )
