"""Keys and references that the source does not declare, found in its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.jobs.common import SCHEMA, catalog, read
from wharf.operators.keys import foreign_keys, key_report
from wharf.plans.catalog import in_schema, primary_keys


def foreign_key_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the source schema that share values with another table's key."""
    columns = catalog(spark, folder)
    names = [r.table_name for r in in_schema(columns, SCHEMA).select("table_name").distinct().collect()]
    keys = {r.table_name: r.key_column for r in primary_keys(columns, SCHEMA).collect()}
    return foreign_keys({name: read(spark, folder, name) for name in names}, keys)


def composite_key_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """All minimal sets of columns that identify the rows of order lines, addresses and the catalog."""
    return key_report({name: read(spark, folder, name) for name in ("order_detail", "address", "column_catalog")})
