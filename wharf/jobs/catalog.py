"""Jobs over the source column catalog: discovery, routing, type and split planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.jobs.common import SCHEMA, catalog, source
from wharf.operators import profile
from wharf.plans import catalog as plans

BINARY_TYPES_SQL = "('binary','varbinary','tinyblob','blob','mediumblob','longblob')"
BLOB_TYPES_SQL = "('tinyblob','blob','mediumblob','longblob')"

# Route of every table (schema and name together) from its columns' base types.
TABLE_ROUTES_SQL = f"""
SELECT table_schema, table_name,
       CASE WHEN bool_or(lower(trim(data_type)) IN {BLOB_TYPES_SQL}) THEN 'blob'
            WHEN bool_or(lower(trim(data_type)) = 'varbinary') THEN 'varbinary'
            ELSE 'plain' END AS route
FROM column_catalog GROUP BY table_schema, table_name
"""

VARBINARY_TABLES_SQL = """
SELECT DISTINCT table_schema, table_name FROM column_catalog
WHERE lower(trim(data_type)) = 'varbinary'
"""

PLAIN_TABLES_SQL = f"SELECT table_schema, table_name FROM ({TABLE_ROUTES_SQL}) WHERE route = 'plain'"

BINARY_COLUMNS_SQL = f"""
SELECT table_schema, table_name, column_name, ordinal_position, lower(trim(data_type)) AS data_type
FROM column_catalog WHERE lower(trim(data_type)) IN {BINARY_TYPES_SQL}
"""

ROUTE_SUMMARY_SQL = f"""
WITH r AS ({TABLE_ROUTES_SQL}),
t AS (SELECT table_schema, count(*) AS n_tables,
             count(*) FILTER (WHERE route = 'plain') AS n_plain,
             count(*) FILTER (WHERE route = 'varbinary') AS n_varbinary,
             count(*) FILTER (WHERE route = 'blob') AS n_blob
      FROM r GROUP BY table_schema),
c AS (SELECT table_schema, count(*) AS n_columns,
             count(*) FILTER (WHERE lower(trim(data_type)) IN {BINARY_TYPES_SQL}) AS n_binary_columns
      FROM column_catalog GROUP BY table_schema)
SELECT t.table_schema, n_tables::BIGINT AS n_tables, n_plain::BIGINT AS n_plain,
       n_varbinary::BIGINT AS n_varbinary, n_blob::BIGINT AS n_blob,
       n_columns::BIGINT AS n_columns, n_binary_columns::BIGINT AS n_binary_columns
FROM t JOIN c USING (table_schema)
"""

NAME_COLLISIONS_SQL = f"""
SELECT table_name, count(DISTINCT table_schema)::BIGINT AS n_schemas, list_sort(list(DISTINCT route)) AS routes
FROM ({TABLE_ROUTES_SQL}) GROUP BY table_name
HAVING count(DISTINCT table_schema) >= 2 AND count(DISTINCT route) >= 2
"""

CATALOG_SCAN_SQL = """
SELECT table_schema, table_name, column_name, ordinal_position, column_type
FROM column_catalog WHERE table_schema = 'shop'
"""

AND_OR_SQL = """
SELECT * FROM column_catalog
WHERE column_type LIKE '%varbinary%' OR column_type LIKE '%blob%' AND table_schema = 'shop'
"""

# The shop tables whose primary key is a single integer column.
SPLIT_BOUNDS_SQL = """
SELECT 'address' AS table_name, 'addressid' AS split_column, min(addressid)::BIGINT AS min_key, max(addressid)::BIGINT AS max_key,
       count(*)::BIGINT AS row_count, count(*) FILTER (WHERE addressid IS NULL)::BIGINT AS null_keys FROM address
UNION ALL SELECT 'order_detail', 'salesorderdetailid', min(salesorderdetailid), max(salesorderdetailid), count(*),
       count(*) FILTER (WHERE salesorderdetailid IS NULL) FROM order_detail
UNION ALL SELECT 'order_header', 'salesorderid', min(salesorderid), max(salesorderid), count(*),
       count(*) FILTER (WHERE salesorderid IS NULL) FROM order_header
UNION ALL SELECT 'product', 'productid', min(productid), max(productid), count(*),
       count(*) FILTER (WHERE productid IS NULL) FROM product
UNION ALL SELECT 'product_photo', 'productphotoid', min(productphotoid), max(productphotoid), count(*),
       count(*) FILTER (WHERE productphotoid IS NULL) FROM product_photo
"""


def find_varbinary_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Tables (any schema) that have a varbinary column."""
    return plans.find_varbinary_tables(catalog(spark, folder))


def find_plain_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Tables (any schema) with neither a varbinary nor a blob-family column."""
    return plans.find_plain_tables(catalog(spark, folder))


def classify_table_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Import route of every table: blob, varbinary or plain."""
    return plans.classify_table_routes(catalog(spark, folder))


def binary_column_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every binary column of every table, found by its declared base type."""
    return plans.binary_column_inventory(catalog(spark, folder))


def catalog_route_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per schema: tables by route, columns and binary columns (sizes an ingestion run)."""
    return plans.catalog_route_summary(catalog(spark, folder))


def catalog_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Table names whose schemas disagree on the route (name-only matching would misroute)."""
    return plans.catalog_name_collisions(catalog(spark, folder))


def column_type_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse type of every source column, binary columns overridden to text."""
    return plans.column_type_plan(catalog(spark, folder))


def catalog_column_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Column metadata of the source schema, as stored."""
    return plans.in_schema(catalog(spark, folder), SCHEMA).select(
        "table_schema", "table_name", "column_name", "ordinal_position", "column_type"
    )


def filter_and_or(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows typed varbinary anywhere, or blob in the source schema (AND binds tighter)."""
    t = F.col("column_type")
    return catalog(spark, folder).filter(t.like("%varbinary%") | (t.like("%blob%") & (F.col("table_schema") == SCHEMA)))


def split_column_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Key range and row count of each table with a single integer primary key."""
    return profile.split_column_bounds(spark, source(folder), catalog(spark, folder), SCHEMA)
