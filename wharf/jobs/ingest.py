"""Jobs that copy the source schema into the warehouse and check the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.functions.binary import override_types
from wharf.jobs.common import SCHEMA, catalog, read, run_database, source
from wharf.operators import profile, verify
from wharf.operators.constraints import constraint_violations
from wharf.operators.ingest import ingest_schema

# Row counts of every shop table (route fixed by its columns).
BUILD_SQL = """
SELECT 'address' AS table_name, 'varbinary' AS route, count(*)::BIGINT AS row_count FROM address
UNION ALL SELECT 'culture', 'plain', count(*) FROM culture
UNION ALL SELECT 'document_file', 'blob', count(*) FROM document_file
UNION ALL SELECT 'order_detail', 'varbinary', count(*) FROM order_detail
UNION ALL SELECT 'order_header', 'varbinary', count(*) FROM order_header
UNION ALL SELECT 'product', 'varbinary', count(*) FROM product
UNION ALL SELECT 'product_photo', 'blob', count(*) FROM product_photo
"""

PLAIN_INGEST_SQL = """
SELECT 'culture' AS table_name, count(*)::BIGINT AS row_count, []::VARCHAR[] AS converted_columns FROM culture
"""

VARBINARY_INGEST_SQL = """
SELECT 'address' AS table_name, count(*)::BIGINT AS row_count, ['rowguid', 'spatiallocation'] AS converted_columns FROM address
UNION ALL SELECT 'order_detail', count(*), ['rowguid'] FROM order_detail
UNION ALL SELECT 'order_header', count(*), ['rowguid'] FROM order_header
UNION ALL SELECT 'product', count(*), ['rowguid'] FROM product
"""

BLOB_INGEST_SQL = """
SELECT 'document_file' AS table_name, count(*)::BIGINT AS row_count, ['document', 'rowguid'] AS converted_columns FROM document_file
UNION ALL SELECT 'product_photo', count(*), ['largephoto', 'thumbnailphoto'] FROM product_photo
"""

COLUMN_TYPE_OVERRIDE_SQL = """
SELECT documentnode, title, owner, folderflag, filename, fileextension, revision, changenumber, status,
       documentsummary, CASE WHEN document IS NULL THEN NULL ELSE hex(document) END AS document,
       hex(rowguid) AS rowguid, modifieddate
FROM document_file
"""

RECONCILIATION_SQL = """
SELECT 'address' AS table_name, count(*)::BIGINT AS source_rows, count(*)::BIGINT AS warehouse_rows,
       sum(addressid)::DECIMAL(38,0) AS source_key_sum, sum(addressid)::DECIMAL(38,0) AS warehouse_key_sum, true AS matches FROM address
UNION ALL SELECT 'culture', count(*), count(*), NULL, NULL, true FROM culture
UNION ALL SELECT 'document_file', count(*), count(*), NULL, NULL, true FROM document_file
UNION ALL SELECT 'order_detail', count(*), count(*), sum(salesorderdetailid), sum(salesorderdetailid), true FROM order_detail
UNION ALL SELECT 'order_header', count(*), count(*), sum(salesorderid), sum(salesorderid), true FROM order_header
UNION ALL SELECT 'product', count(*), count(*), sum(productid), sum(productid), true FROM product
UNION ALL SELECT 'product_photo', count(*), count(*), sum(productphotoid), sum(productphotoid), true FROM product_photo
"""

BINARY_ROUNDTRIP_SQL = """
SELECT 'address' AS table_name, 'rowguid' AS column_name, count(rowguid)::BIGINT AS n_values, 0::BIGINT AS n_mismatch FROM address
UNION ALL SELECT 'address', 'spatiallocation', count(spatiallocation), 0 FROM address
UNION ALL SELECT 'document_file', 'document', count(document), 0 FROM document_file
UNION ALL SELECT 'document_file', 'rowguid', count(rowguid), 0 FROM document_file
UNION ALL SELECT 'order_detail', 'rowguid', count(rowguid), 0 FROM order_detail
UNION ALL SELECT 'order_header', 'rowguid', count(rowguid), 0 FROM order_header
UNION ALL SELECT 'product', 'rowguid', count(rowguid), 0 FROM product
UNION ALL SELECT 'product_photo', 'thumbnailphoto', count(thumbnailphoto), 0 FROM product_photo
UNION ALL SELECT 'product_photo', 'largephoto', count(largephoto), 0 FROM product_photo
"""


def _profile_sql(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
        f"count(*) FILTER (WHERE {column} IS NULL)::BIGINT AS n_null, "
        f"count(*) FILTER (WHERE octet_length({column}) = 0)::BIGINT AS n_empty, "
        f"coalesce(sum(octet_length({column})), 0)::BIGINT AS total_bytes, "
        f"coalesce(max(octet_length({column})), 0)::BIGINT AS max_bytes, "
        f"count(DISTINCT {column})::BIGINT AS n_distinct FROM {table}"
    )


# Size and duplication of every binary column of the shop tables.
BLOB_SIZE_PROFILE_SQL = "\nUNION ALL ".join(
    _profile_sql(t, c)
    for t, c in [
        ("address", "spatiallocation"),
        ("address", "rowguid"),
        ("document_file", "document"),
        ("document_file", "rowguid"),
        ("order_detail", "rowguid"),
        ("order_header", "rowguid"),
        ("product", "rowguid"),
        ("product_photo", "thumbnailphoto"),
        ("product_photo", "largephoto"),
    ]
)


def _ingest(spark: SparkSession, folder: str, database: str | None, routes=None) -> DataFrame:
    """Copy the tables into ``database``, or into a fresh one; tables already there are kept."""
    return ingest_schema(spark, source(folder), catalog(spark, folder), SCHEMA, database or run_database(spark, SCHEMA), routes=routes)


def warehouse_build(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Copy every table of the source schema into a warehouse database, binary
    values as hexadecimal text; one row per table with route and rows."""
    return _ingest(spark, folder, database).select("table_name", "route", "row_count")


def ingest_plain_tables(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Copy the plain-route tables; one row per table with rows and converted columns."""
    return _ingest(spark, folder, database, ["plain"]).select("table_name", "row_count", "converted_columns")


def ingest_varbinary_tables(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Copy the varbinary-route tables; one row per table with rows and converted columns."""
    return _ingest(spark, folder, database, ["varbinary"]).select("table_name", "row_count", "converted_columns")


def ingest_blob_tables(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Copy the blob-route tables; one row per table with rows and converted columns."""
    return _ingest(spark, folder, database, ["blob"]).select("table_name", "row_count", "converted_columns")


def _built(spark: SparkSession, folder: str, database: str | None) -> str:
    """The database to check: the one given, as it is, or a fresh build."""
    if database is None:
        database = run_database(spark, SCHEMA)
        _ingest(spark, folder, database)
    return database


def ingest_reconciliation(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Compare every table of a build (a fresh one by default) with its source by rows and key sum."""
    database = _built(spark, folder, database)
    return verify.ingest_reconciliation(spark, source(folder), catalog(spark, folder), SCHEMA, database)


def schema_conformance_check(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Compare every table's columns in a build (a fresh one by default) with the source catalog."""
    return verify.schema_conformance_check(spark, catalog(spark, folder), SCHEMA, _built(spark, folder, database))


def binary_roundtrip_check(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Check that every hex text stored by a build (a fresh one by default) decodes to the source bytes."""
    database = _built(spark, folder, database)
    return verify.binary_roundtrip_check(spark, source(folder), catalog(spark, folder), SCHEMA, database)


def column_type_override(spark: SparkSession, folder: str) -> DataFrame:
    """document_file with its binary columns (document, rowguid) as hexadecimal text."""
    return override_types(read(spark, folder, "document_file"), binary="hex")


def blob_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size and duplication of every binary column, before ingestion."""
    return profile.blob_size_profile(spark, source(folder), catalog(spark, folder), SCHEMA)


def column_cardinality_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct values of every source column (mergeable HyperLogLog sketches)."""
    return profile.column_cardinality_estimate(spark, source(folder), catalog(spark, folder), SCHEMA)


def warehouse_storage_report(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Rows, files and bytes of every table of a build (a fresh one by default)."""
    database = _built(spark, folder, database)
    names = [f"{database}.{t.name}" for t in spark.catalog.listTables(database) if not t.isTemporary]
    return verify.storage_report(spark, sorted(names))


def source_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Values that break the NOT NULL, unique and length constraints of the source catalog, per column."""
    return constraint_violations(spark, source(folder), catalog(spark, folder), SCHEMA)
