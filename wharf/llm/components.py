"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.storage import materialize


def components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (``a``, ``b``) with the smallest vertex it can reach.

    Alternates two steps until no edge changes: every vertex links its larger
    neighbours to its smallest one, then its smaller neighbours. Both only ever
    take minima and join on the vertex, so no vertex's neighbours are gathered
    in one place, and the number of steps grows with the logarithm of the
    longest path.

    Returns ``vertex`` and ``root``, without the roots themselves.
    """
    links = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := fingerprint(links)) != before:
        before = now
        links = materialize(relink(relink(links, both_ways=True), both_ways=False))
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("root"))


def relink(links: DataFrame, both_ways: bool) -> DataFrame:
    """One step: link the neighbours of each vertex to the smallest of them and itself.

    ``links`` point from the larger vertex ``a`` to the smaller ``b``. With
    ``both_ways`` the larger neighbours are relinked, otherwise the smaller
    ones and the vertex itself.
    """
    if both_ways:
        sides = links.union(links.select("b", "a"))
        least = sides.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = links.select(F.col("b").alias("a"), F.col("a").alias("end")).join(least, "a")
        return moved.where("end != least").select(F.col("end").alias("a"), F.col("least").alias("b")).distinct()
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def fingerprint(links: DataFrame) -> tuple:
    """Number and order-free checksum of the edges, to see whether a step changed any."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
