"""Warehouse reports over orders and referential checks after ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharf.functions.money import line_amount, round_money


def sales_by_product_month(detail: DataFrame, header: DataFrame) -> DataFrame:
    """Order lines, units and exact revenue per product and order month.

    Lines without a header are left out (inner join). Only the header's key
    and month cross the shuffle; adaptive skew-join handling splits an order
    with very many lines. The final aggregation is combined map-side.
    """
    month = F.format_string("%04d-%02d", F.year("orderdate"), F.month("orderdate"))
    months = header.select("salesorderid", month.alias("month"))
    lines = detail.select("salesorderid", "productid", "orderqty", line_amount().alias("amount"))
    return (
        lines.join(months, "salesorderid")
        .groupBy("productid", "month")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_lines"),
            F.sum("orderqty").cast("long").alias("units"),
            round_money(F.sum("amount")).alias("revenue"),
        )
    )


def sales_by_territory_year(header: DataFrame) -> DataFrame:
    """Orders, distinct customers and exact subtotal per territory and order year."""
    return header.groupBy("territoryid", F.year("orderdate").alias("year")).agg(
        F.count(F.lit(1)).cast("long").alias("n_orders"),
        F.countDistinct("customerid").cast("long").alias("n_customers"),
        F.sum("subtotal").cast("decimal(38,4)").alias("subtotal_sum"),
    )


def top_products_by_revenue(detail: DataFrame, product: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the greatest revenue (ties to the smaller id), named.

    Revenue per product is aggregated map-side first; the top ``n`` is taken
    without a global sort (take-ordered). The names are looked up by a semi
    join that broadcasts only the ``n`` top keys (a side of proven size) and
    streams the product table, so product is never shuffled or broadcast;
    the final outer join has at most ``n`` rows per product key on each side.
    """
    revenue = detail.groupBy("productid").agg(round_money(F.sum(line_amount())).alias("revenue"))
    top = revenue.orderBy(F.col("revenue").desc(), F.col("productid").asc()).limit(n)
    names = product.select("productid", "name").join(F.broadcast(top.select("productid")), "productid", "left_semi")
    ranked = top.join(names, "productid", "left")
    order = Window.orderBy(F.col("revenue").desc(), F.col("productid").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "productid", "name", "revenue"
    )


def orphan_order_lines(detail: DataFrame, header: DataFrame) -> DataFrame:
    """Order lines whose order header is missing."""
    return detail.select("salesorderdetailid", "salesorderid", "productid").join(
        header.select("salesorderid"), "salesorderid", "left_anti"
    ).select("salesorderdetailid", "salesorderid", "productid")


def bought_together(detail: DataFrame, part_products: int = 1000) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance (``lift``).

    A product counts once per order, however many lines it has there. In an
    order of many products, one side of the pairs is dealt out by product and the
    other copied to each part, so no task makes all of the order's pairs.
    """
    baskets = detail.select("salesorderid", "productid").filter("salesorderid IS NOT NULL AND productid IS NOT NULL").distinct()
    n_orders = detail.agg(F.countDistinct("salesorderid").cast("double")).scalar()
    large = baskets.groupBy("salesorderid").agg(F.ceil(F.count(F.lit(1)) / part_products).alias("parts")).where("parts > 1")
    dealt = baskets.join(large, "salesorderid", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    first = dealt.select("salesorderid", F.pmod(F.xxhash64("productid"), "parts").alias("part"), F.col("productid").alias("product_a"))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    second = dealt.select("salesorderid", every_part, F.col("productid").alias("product_b"))
    pairs = first.join(second, ["salesorderid", "part"]).filter("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))
    held = baskets.groupBy("productid").agg(F.count(F.lit(1)).cast("double").alias("n"))
    held_a, held_b = (held.select(F.col("productid").alias(f"product_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    lift = F.col("n_orders") * n_orders / (F.col("n_a") * F.col("n_b"))
    return pairs.join(held_a, "product_a").join(held_b, "product_b").select("product_a", "product_b", "n_orders", lift.alias("lift"))


def customer_retention(header: DataFrame) -> DataFrame:
    """How many customers of each starting month order again in the months after, and for how much.

    A customer belongs to the month of the first order. Every cohort has a row
    for each month up to the latest order in the table, also for those without
    orders. Orders are summed per customer and month first, so a customer has no
    more rows than months.
    """
    month = (F.year("orderdate") * 12 + F.month("orderdate") - 1).alias("month")
    active = header.groupBy("customerid", month).agg(F.sum("subtotal").alias("subtotal"))
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customerid")))
    found = active.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(
        F.count("*").alias("n_active"), F.sum("subtotal").alias("subtotal_sum")
    )
    last = header.agg(F.max(month)).scalar()
    later = F.explode(F.sequence(F.lit(0), last - F.col("cohort"))).alias("months_since")
    grid = found.where("months_since = 0").select("cohort", later, F.col("n_active").alias("cohort_size"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return grid.join(found, ["cohort", "months_since"], "left").select(
        cohort.alias("cohort"), "months_since", "cohort_size", F.coalesce("n_active", F.lit(0)).alias("n_active"),
        F.coalesce("subtotal_sum", F.lit(0)).cast("decimal(38,4)").alias("subtotal_sum"),
    )
