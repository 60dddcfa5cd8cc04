"""Jobs over single tables: projections, filters, anti joins, and warehouse table operations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.jobs.common import read, run_database
from wharf.operators.relational import not_in
from wharf.sources import warehouse

PROJECT_SQL = "SELECT productid, name, listprice FROM product"
FILTER_EQUALS_SQL = "SELECT * FROM order_header WHERE status = 5"
FILTER_LIKE_SQL = "SELECT * FROM address WHERE city LIKE '%ar%'"
FILTER_NOT_LIKE_SQL = "SELECT * FROM culture WHERE cultureid NOT LIKE '%ar%'"
NOT_IN_SQL = "SELECT addressid FROM address WHERE addressid NOT IN (SELECT shiptoaddressid FROM order_header)"
DISTINCT_SQL = "SELECT DISTINCT city, stateprovinceid FROM address"
TABLE_SCAN_SQL = "SELECT * FROM product"
CTAS_SQL = "SELECT * FROM order_detail WHERE productid = 1207"
INSERT_VALUES_SQL = """
SELECT * FROM culture UNION ALL SELECT 'xx-TEST', 'Test culture', TIMESTAMP '2025-06-01 00:00:00'
"""
PREVIEW_SQL = "SELECT * FROM address ORDER BY addressid LIMIT 20"
REPLACE_SQL = "SELECT * FROM order_header WHERE status = 5"


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """productid, name and listprice of every product."""
    return read(spark, folder, "product").select("productid", "name", "listprice")


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Shipped orders (status 5)."""
    return read(spark, folder, "order_header").filter(F.col("status") == 5)


def filter_like(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses whose city contains 'ar' (case-sensitive)."""
    return read(spark, folder, "address").filter(F.col("city").like("%ar%"))


def filter_not_like(spark: SparkSession, folder: str) -> DataFrame:
    """Cultures for which ``cultureid NOT LIKE '%ar%'`` is true (NULL ids are dropped)."""
    return read(spark, folder, "culture").filter(~F.col("cultureid").like("%ar%"))


def anti_join_not_in(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses never used as a ship-to address, with SQL NOT IN semantics."""
    address = read(spark, folder, "address")
    header = read(spark, folder, "order_header")
    return not_in(address, "addressid", header, "shiptoaddressid").select("addressid")


def select_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (city, stateprovinceid) pairs, compared exactly."""
    return read(spark, folder, "address").select("city", "stateprovinceid").distinct()


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Save product as a warehouse table and read it back by its qualified name."""
    name = f"{run_database(spark, 'wh')}.product"
    warehouse.load(read(spark, folder, "product"), name, "errorifexists")
    return warehouse.read_table(spark, name)


def create_table_as_select(spark: SparkSession, folder: str) -> DataFrame:
    """Create a table of the order lines of product 1207, then a full copy of it."""
    db = run_database(spark, "wh")
    first, second = f"{db}.order_detail_1207", f"{db}.order_detail_1207_copy"
    warehouse.create_table(read(spark, folder, "order_detail").filter(F.col("productid") == 1207), first)
    warehouse.create_table(spark.table(first), second)
    return spark.table(second)


def insert_values(spark: SparkSession, folder: str) -> DataFrame:
    """Append one literal row, by position, to a warehouse copy of culture."""
    name = f"{run_database(spark, 'wh')}.culture"
    warehouse.load(read(spark, folder, "culture"), name, "errorifexists")
    warehouse.insert_rows(spark, name, [("xx-TEST", "Test culture", datetime(2025, 6, 1))])
    return spark.table(name)


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 addresses with the smallest ids."""
    return warehouse.preview(read(spark, folder, "address"), 20, ["addressid"])


def replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a warehouse copy of order_header by its own shipped orders, through a stage."""
    name = f"{run_database(spark, 'wh')}.order_header"
    warehouse.load(read(spark, folder, "order_header"), name, "errorifexists")
    return warehouse.replace_table(spark, name, lambda current: current.filter(F.col("status") == 5))
