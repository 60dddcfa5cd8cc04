"""Warehouse reports, referential checks and skew/split profiling over the order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.jobs.common import read
from wharf.operators import profile, reports

_AMOUNT = "d.unitprice::DECIMAL(19,4) * (1 - d.unitpricediscount)::DECIMAL(7,4) * d.orderqty::DECIMAL(10,0)"

SALES_BY_PRODUCT_MONTH_SQL = f"""
SELECT d.productid, strftime(h.orderdate, '%Y-%m') AS month, count(*)::BIGINT AS n_lines,
       sum(d.orderqty)::BIGINT AS units, round(sum({_AMOUNT}), 2)::DECIMAL(38,2) AS revenue
FROM order_detail d JOIN order_header h ON d.salesorderid = h.salesorderid
GROUP BY 1, 2
"""

SALES_BY_TERRITORY_YEAR_SQL = """
SELECT territoryid, year(orderdate)::INT AS year, count(*)::BIGINT AS n_orders,
       count(DISTINCT customerid)::BIGINT AS n_customers, sum(subtotal)::DECIMAL(38,4) AS subtotal_sum
FROM order_header GROUP BY 1, 2
"""

TOP_PRODUCTS_SQL = f"""
WITH r AS (SELECT d.productid, round(sum({_AMOUNT}), 2)::DECIMAL(38,2) AS revenue FROM order_detail d GROUP BY 1),
t AS (SELECT * FROM r ORDER BY revenue DESC, productid LIMIT 10)
SELECT (row_number() OVER (ORDER BY t.revenue DESC, t.productid))::INT AS rank, t.productid, p.name, t.revenue
FROM t LEFT JOIN product p ON p.productid = t.productid
"""

ORPHAN_LINES_SQL = """
SELECT salesorderdetailid, salesorderid, productid FROM order_detail d
WHERE NOT EXISTS (SELECT 1 FROM order_header h WHERE h.salesorderid = d.salesorderid)
"""

HOT_KEYS_SQL = """
WITH pairs AS (
  SELECT 'order_detail' AS t, 'productid' AS c, productid::BIGINT AS v FROM order_detail
  UNION ALL SELECT 'order_detail', 'salesorderid', salesorderid FROM order_detail
  UNION ALL SELECT 'order_header', 'customerid', customerid FROM order_header
  UNION ALL SELECT 'order_header', 'shiptoaddressid', shiptoaddressid FROM order_header
  UNION ALL SELECT 'address_changes', 'addressid', addressid FROM address_changes),
tot AS (SELECT t, c, count(*) AS n FROM pairs GROUP BY t, c),
top AS (SELECT t, c, v, count(*) AS n FROM pairs WHERE v IS NOT NULL GROUP BY t, c, v
        QUALIFY row_number() OVER (PARTITION BY t, c ORDER BY count(*) DESC, v) = 1)
SELECT tot.t AS table_name, tot.c AS column_name, top.v AS top_value, top.n::BIGINT AS top_rows,
       tot.n::BIGINT AS total_rows, (top.n / tot.n)::DOUBLE AS top_share
FROM tot LEFT JOIN top ON tot.t = top.t AND tot.c = top.c
"""

PHOTO_DUPLICATES_SQL = """
WITH p AS (SELECT productphotoid, thumbnailphoto FROM product_photo WHERE thumbnailphoto IS NOT NULL),
g AS (SELECT thumbnailphoto, count(*) AS n, min(productphotoid) AS canon FROM p GROUP BY thumbnailphoto HAVING count(*) > 1)
SELECT p.productphotoid, g.canon AS canonical_id, g.n::BIGINT AS n_copies, octet_length(p.thumbnailphoto)::BIGINT AS thumb_bytes
FROM p JOIN g ON p.thumbnailphoto = g.thumbnailphoto
"""

PARTITION_RANGES_SQL = """
WITH b AS (SELECT min(salesorderdetailid) AS lo, max(salesorderdetailid) AS hi FROM order_detail),
parts AS (SELECT r.i AS p, lo + (r.i * (hi - lo + 1)) // 4 AS lower_bound, lo + ((r.i + 1) * (hi - lo + 1)) // 4 AS upper_bound
          FROM b, range(4) r(i))
SELECT p::INT AS partition, lower_bound::BIGINT AS lower_bound, upper_bound::BIGINT AS upper_bound,
       (SELECT count(*) FROM order_detail d
        WHERE (p = 0 AND (d.salesorderdetailid IS NULL OR d.salesorderdetailid < upper_bound))
           OR (p = 3 AND d.salesorderdetailid >= lower_bound)
           OR (p IN (1, 2) AND d.salesorderdetailid >= lower_bound AND d.salesorderdetailid < upper_bound))::BIGINT AS row_count
FROM parts
"""

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT salesorderid, productid FROM order_detail),
n AS (SELECT productid, count(*)::DOUBLE AS n FROM b GROUP BY productid),
p AS (SELECT x.productid AS product_a, y.productid AS product_b, count(*)::BIGINT AS n_orders
      FROM b x JOIN b y ON x.salesorderid = y.salesorderid AND x.productid < y.productid GROUP BY 1, 2)
SELECT p.*, p.n_orders * (SELECT count(DISTINCT salesorderid) FROM order_detail)::DOUBLE / (a.n * c.n) AS lift
FROM p JOIN n a ON a.productid = p.product_a JOIN n c ON c.productid = p.product_b
"""

RETENTION_SQL = """
WITH a AS (SELECT customerid, year(orderdate) * 12 + month(orderdate) - 1 AS m, sum(subtotal) AS subtotal FROM order_header GROUP BY 1, 2),
c AS (SELECT *, min(m) OVER (PARTITION BY customerid) AS cohort FROM a),
s AS (SELECT cohort, count(DISTINCT customerid) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT s.*, unnest(range((SELECT max(m) FROM a) - cohort + 1)) AS months_since FROM s)
SELECT format('{:04d}-{:02d}', g.cohort // 12, g.cohort % 12 + 1) AS cohort, g.months_since::INT AS months_since, g.cohort_size,
       count(c.customerid) AS n_active, coalesce(sum(c.subtotal), 0)::DECIMAL(38,4) AS subtotal_sum
FROM g LEFT JOIN c ON c.cohort = g.cohort AND c.m = g.cohort + g.months_since GROUP BY g.cohort, g.months_since, g.cohort_size
"""


def sales_by_product_month(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines, units and exact revenue per product and order month."""
    return reports.sales_by_product_month(read(spark, folder, "order_detail"), read(spark, folder, "order_header"))


def sales_by_territory_year(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, distinct customers and subtotal per territory and order year."""
    return reports.sales_by_territory_year(read(spark, folder, "order_header"))


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest revenue over all order lines."""
    return reports.top_products_by_revenue(read(spark, folder, "order_detail"), read(spark, folder, "product"))


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose order header is missing."""
    return reports.orphan_order_lines(read(spark, folder, "order_detail"), read(spark, folder, "order_header"))


def hot_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent value and its share for the main join and partition keys."""
    return profile.hot_keys(
        [
            ("order_detail", read(spark, folder, "order_detail"), ["productid", "salesorderid"]),
            ("order_header", read(spark, folder, "order_header"), ["customerid", "shiptoaddressid"]),
            ("address_changes", read(spark, folder, "address_changes"), ["addressid"]),
        ]
    )


def photo_duplicate_content(spark: SparkSession, folder: str) -> DataFrame:
    """Product photos whose thumbnail bytes equal another photo's, with the canonical id."""
    return profile.duplicate_content(read(spark, folder, "product_photo"), "productphotoid", "thumbnailphoto")


def import_partition_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Four key ranges of a parallel read of order_detail and the rows in each."""
    return profile.partition_ranges(read(spark, folder, "order_detail"), "salesorderdetailid", 4)


def balanced_split_points(spark: SparkSession, folder: str) -> DataFrame:
    """Seven salesorderid boundaries cutting order_detail into eight nearly equal parts."""
    return profile.balanced_split_points(read(spark, folder, "order_detail"), "salesorderid", 8)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products bought in the same order, with their lift over chance."""
    return reports.bought_together(read(spark, folder, "order_detail"))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of each starting month who order again later, and their spending."""
    return reports.customer_retention(read(spark, folder, "order_header"))
