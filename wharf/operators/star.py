"""Star schema: fact tables and dimensions in which every fact key has exactly one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.binary import override_types
from wharf.functions.money import line_amount
from wharf.sources import warehouse


def complete_dimension(dim: DataFrame, key: str, fact: DataFrame, fact_key: str) -> DataFrame:
    """The dimension plus a row of NULL attributes for every fact key it lacks."""
    used = fact.select(F.col(fact_key).alias(key)).filter(F.col(key).isNotNull()).distinct()
    return dim.unionByName(used.join(dim.select(key), key, "left_anti"), allowMissingColumns=True)


def unmatched_keys(dim: DataFrame, key: str, fact: DataFrame, fact_key: str) -> DataFrame:
    """Non-null fact keys that do not have exactly one dimension row, with the number they have."""
    used = fact.select(F.col(fact_key).alias(key)).filter(F.col(key).isNotNull()).distinct()
    held = dim.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return used.join(held, key, "left").select(key, F.coalesce("n", F.lit(0)).alias("n")).filter("n <> 1")


def sales_fact(detail: DataFrame, header: DataFrame) -> DataFrame:
    """One row per order line with its exact amount; header columns are NULL for lines without one."""
    orders = header.select("salesorderid", F.col("orderdate").cast("date").alias("order_date"), "customerid", "shiptoaddressid")
    lines = detail.select("salesorderdetailid", "salesorderid", "productid", "orderqty", line_amount().alias("amount"))
    return lines.join(orders, "salesorderid", "left")


def build_sales_star(
    spark: SparkSession, database: str, detail: DataFrame, header: DataFrame, product: DataFrame, address: DataFrame
) -> DataFrame:
    """Write ``fact_sales``, ``dim_product`` and ``dim_address``, and return the star read back.

    The fact table is written first; the dimensions are completed from its keys,
    so a sale of an unknown product or to an unknown address keeps its place in
    every inner join. Fails if a fact key has no dimension row, or several.
    """
    warehouse.publish_new(spark, sales_fact(detail, header), f"{database}.fact_sales")
    fact = spark.table(f"{database}.fact_sales")
    dims = {}
    for name, rows, key, fact_key in (
        ("dim_product", product, "productid", "productid"),
        ("dim_address", address, "addressid", "shiptoaddressid"),
    ):
        complete = complete_dimension(override_types(rows, binary="hex"), key, fact, fact_key)
        warehouse.publish_new(spark, complete, f"{database}.{name}")
        dims[name] = spark.table(f"{database}.{name}")
        wrong = unmatched_keys(dims[name], key, fact, fact_key).take(5)
        if wrong:
            raise ValueError(f"{name} does not have exactly one row for each of these keys: {wrong}")
    products = dims["dim_product"].select("productid", F.col("name").alias("product_name"))
    cities = dims["dim_address"].select(F.col("addressid").alias("shiptoaddressid"), F.col("city").alias("ship_to_city"))
    return fact.join(products, "productid", "left").join(cities, "shiptoaddressid", "left").select(
        "salesorderdetailid", "salesorderid", "order_date", "customerid", "productid", "product_name",
        "shiptoaddressid", "ship_to_city", "orderqty", "amount",
    )
