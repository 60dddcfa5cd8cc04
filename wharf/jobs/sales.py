"""The sales star schema: order lines with product and address dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.jobs.common import read, run_database
from wharf.operators.clustering import file_ranges, write_clustered
from wharf.operators.star import build_sales_star

SALES_STAR_SQL = """
SELECT d.salesorderdetailid, d.salesorderid, h.orderdate::DATE AS order_date, h.customerid, d.productid, p.name AS product_name,
       h.shiptoaddressid, a.city AS ship_to_city, d.orderqty,
       (d.unitprice::DECIMAL(19,4) * (1 - d.unitpricediscount)::DECIMAL(7,4) * d.orderqty::DECIMAL(10,0))::DECIMAL(38,8) AS amount
FROM order_detail d LEFT JOIN order_header h ON h.salesorderid = d.salesorderid
LEFT JOIN product p ON p.productid = d.productid LEFT JOIN address a ON a.addressid = h.shiptoaddressid
"""


def sales_star_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales star in a fresh database and return it joined, one row per order line."""
    tables = [read(spark, folder, name) for name in ("order_detail", "order_header", "product", "address")]
    return build_sales_star(spark, run_database(spark, "star"), *tables)


def sales_fact_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order lines so that filters on product, date or customer skip files, and describe each file."""
    orders = read(spark, folder, "order_header").select("salesorderid", "orderdate", "customerid")
    fact = read(spark, folder, "order_detail").join(orders, "salesorderid", "left")
    table = f"{run_database(spark, 'star')}.fact_sales_clustered"
    columns = ["productid", "orderdate", "customerid"]
    write_clustered(spark, fact, table, columns)
    return file_ranges(spark.table(table), columns)
