"""Erasing the personal data of customers who stopped ordering."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.time import ntz_literal
from wharf.sources import warehouse

ORDER_DATA = {"accountnumber": None, "purchaseordernumber": None, "comment": None}
ADDRESS_DATA = {"addressline1": "", "addressline2": None, "postalcode": "", "spatiallocation": None}
# Columns of an order that name an address.
ADDRESSES = ["billtoaddressid", "shiptoaddressid"]


def lapsed_orders(header: DataFrame, cutoff: str) -> DataFrame:
    """The orders with ``lapsed``: whether their customer has none at or after ``cutoff``."""
    last = header.groupBy("customerid").agg(F.max("orderdate").alias("last")).select(
        F.col("customerid").alias("_customer"), (F.col("last") < ntz_literal(cutoff)).alias("lapsed")
    )
    return header.join(last, F.col("customerid").eqNullSafe(F.col("_customer"))).select("salesorderid", *ADDRESSES, "lapsed")


def concerned_rows(header: DataFrame, address: DataFrame, cutoff: str) -> DataFrame:
    """What to erase, as ``table_name`` and ``row_id``.

    These are the orders of lapsed customers, and the addresses that only such orders name.
    """
    orders = lapsed_orders(header, cutoff)
    named = orders.select(F.explode(F.array(*ADDRESSES)).alias("addressid"), "lapsed")
    unused = named.groupBy("addressid").agg(F.every("lapsed").alias("lapsed")).where("lapsed")
    found = orders.where("lapsed").select(F.lit("order_header").alias("table_name"), F.col("salesorderid").alias("row_id"))
    gone = address.select("addressid").join(unused, "addressid", "left_semi")
    return found.union(gone.select(F.lit("address"), "addressid"))


def overwrite_values(spark: SparkSession, table: str, key: str, rows: DataFrame, values: Mapping[str, str | None]) -> None:
    """Set columns of the listed rows to fixed values; other rows and columns stay as they are.

    The table is rewritten and its old files are deleted, so no copy of the
    values stays behind.
    """
    listed = rows.select(F.col("row_id").alias("_listed"))

    def changed(old: DataFrame) -> DataFrame:
        hit = F.col("_listed").isNotNull()
        columns = [F.when(hit, F.lit(values[c])).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in old.columns]
        return old.join(listed, F.col(key) == F.col("_listed"), "left").select(*columns)

    warehouse.replace_table(spark, table, changed)


def erase_lapsed_customers(spark: SparkSession, orders: str, addresses: str, log: str, cutoff: str) -> DataFrame:
    """Erase personal data from the warehouse tables ``orders`` and ``addresses``, and return the log.

    Row counts, keys, dates and amounts stay the same. The rows concerned are
    stored in ``log`` before anything changes. A rerun, after a stop or later,
    erases what was left and lists the same rows.
    """
    for table in (orders, addresses, log):
        warehouse.recover(spark, table)
    warehouse.replace_table(spark, log, concerned_rows(spark.table(orders), spark.table(addresses), cutoff))
    logged = spark.table(log)
    overwrite_values(spark, orders, "salesorderid", logged.where("table_name = 'order_header'"), ORDER_DATA)
    overwrite_values(spark, addresses, "addressid", logged.where("table_name = 'address'"), ADDRESS_DATA)
    return logged
