"""Source tables behind a JDBC connection.

Credentials travel only in the ``properties`` mapping handed to Spark's JDBC
reader; they are never put into URLs, SQL text, log lines or ``repr``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def split_predicates(column: str, lo: int, hi: int, partitions: int) -> list[str]:
    """WHERE clauses for ``partitions`` ranges of an integer key.

    Boundaries are ``b_i = lo + floor(i * (hi - lo + 1) / partitions)``; range i
    covers ``[b_i, b_(i+1))``. The first range also takes NULL keys and keys
    below ``lo``; the last also takes keys above ``hi``, so every row is read
    exactly once even when the bounds are stale.
    """
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    size = hi - lo + 1
    bounds = [lo + (i * size) // partitions for i in range(partitions + 1)]
    quoted = column
    preds = []
    for i in range(partitions):
        lower = None if i == 0 else f"{quoted} >= {bounds[i]}"
        upper = None if i == partitions - 1 else f"{quoted} < {bounds[i + 1]}"
        parts = [p for p in (lower, upper) if p]
        clause = " AND ".join(parts) if parts else "1 = 1"
        if i == 0:
            clause = f"({clause}) OR {quoted} IS NULL"
        preds.append(clause)
    return preds


def point_predicates(column: str, points: list[int]) -> list[str]:
    """WHERE clauses for ranges cut at measured split points.

    ``points`` are ascending key values, for example from
    :func:`wharf.operators.profile.balanced_split_points` over the previous
    warehouse copy, so that a skewed key gets ranges of nearly equal row
    counts instead of equal width. Range i covers ``[p_(i-1), p_i)``; the first
    range also takes NULL keys and the last everything from the last point on.
    Repeated points collapse, so no range is empty by construction.
    """
    cuts = sorted(set(points))
    if not cuts:
        return ["1 = 1"]
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


@dataclass(frozen=True)
class JdbcSource:
    """A relational source reached through Spark's JDBC reader."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    fetch_size: int = 10_000

    def _props(self, **extra: str) -> dict[str, str]:
        # Wall-clock DATETIME columns arrive as TIMESTAMP_NTZ, untouched by
        # the JVM's or the session's time zone.
        props = {"fetchsize": str(self.fetch_size), "preferTimestampNTZ": "true", **self.properties}
        props.update(extra)
        return props

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a whole table with one reader task (no split key needed)."""
        return spark.read.jdbc(self.url, table, properties=self._props())

    def key_bounds(self, spark: SparkSession, table: str, column: str) -> tuple[int | None, int | None]:
        """Minimum and maximum of an integer key, computed inside the database."""
        query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
        row = (
            spark.read.format("jdbc")
            .options(url=self.url, query=query, **self._props())
            .load()
            .first()
        )
        return (row["lo"], row["hi"]) if row else (None, None)

    def read_parallel(
        self, spark: SparkSession, table: str, column: str, partitions: int = 4
    ) -> DataFrame:
        """Read a table as ``partitions`` key ranges, one task (and connection) each.

        Ranges come from :func:`split_predicates`, so NULL keys and keys outside
        the bounds are still read once. A table with no key values falls back
        to a single reader.
        """
        lo, hi = self.key_bounds(spark, table, column)
        if lo is None:
            return self.read(spark, table)
        preds = split_predicates(column, int(lo), int(hi), partitions)
        return spark.read.jdbc(self.url, table, predicates=preds, properties=self._props())

    def read_at_points(self, spark: SparkSession, table: str, column: str, points: list[int]) -> DataFrame:
        """Read a table in ranges cut at ``points`` (see :func:`point_predicates`)."""
        preds = point_predicates(column, points)
        return spark.read.jdbc(self.url, table, predicates=preds, properties=self._props())

    def columns(self, spark: SparkSession, schema: str) -> DataFrame:
        """The source's column catalog for one schema (information_schema.columns)."""
        query = (
            "SELECT table_schema, table_name, column_name, ordinal_position, column_type, "
            "data_type, is_nullable, column_key, character_maximum_length "
            "FROM information_schema.columns "
            f"WHERE table_schema = '{schema.replace(chr(39), chr(39) * 2)}'"
        )
        return spark.read.format("jdbc").options(url=self.url, query=query, **self._props()).load()
