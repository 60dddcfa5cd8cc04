"""Finding the keys of tables and the references between them from the data itself."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.operators.combine import union_all

INTEGERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
# Longer texts are compared by their SHA-256 digests, whose 64 digits no shorter text has.
LONGEST_TEXT = 32
# Rows looked at on the driver to rule out column sets before any table is read in full.
EVIDENCE_ROWS = 1000
# Rows looked at for each column set in which rows of the whole table agree.
SHARED_ROWS = 1000


def comparable(df: DataFrame) -> dict[str, Column]:
    """The integer and text columns, each as text that is equal exactly where the values are."""
    out = {}
    for f in df.schema.fields:
        value = F.col(f"`{f.name}`")
        if isinstance(f.dataType, INTEGERS):
            out[f.name] = F.concat(F.lit("i"), value.cast("string"))
        elif isinstance(f.dataType, T.StringType):
            out[f.name] = F.concat(F.lit("t"), F.when(F.octet_length(value) > LONGEST_TEXT, F.sha2(value, 256)).otherwise(value))
    return out


def foreign_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """Columns that share values with the key of another table.

    ``tables`` are named, and ``keys`` names the key column of those that have one.
    Integers of any width are compared with integer keys by value, texts with
    text keys exactly. Returns ``table_name``, ``column_name``, ``key_table``,
    ``key_column`` (in lower case), ``n_values`` (different values of the column, null
    aside) and ``n_missing`` (those that the key lacks).

    Every table is read once, into an index from values to the columns that
    hold them. A value takes part once per column, however often it occurs, and
    its list is no longer than the number of columns, so no two columns are
    ever joined.
    """
    names: list[tuple[str, str]] = []
    held = []
    for table, df in tables.items():
        entries = []
        for column, value in comparable(df).items():
            entries.append(F.struct(F.lit(len(names)).alias("place"), value.alias("value")))
            names.append((table.lower(), column.lower()))
        if entries:
            held.append(df.select(F.inline(F.array(*entries))))
    own_key = {table.lower(): key.lower() for table, key in keys.items()}
    is_key = [own_key.get(table) == column for table, column in names]

    index = union_all(held).where("value is not null").groupBy("value", "place").agg(F.lit(1)).groupBy("value")
    index = index.agg(F.collect_set("place").alias("places"))
    key_places = F.array(*(F.lit(i) for i, key in enumerate(is_key) if key)).cast("array<int>")
    met = index.select(F.explode("places").alias("place"), F.array_intersect("places", key_places).alias("keys"))
    # -1 stands for the column itself: how many values it has.
    pairs = met.select("place", F.explode(F.concat(F.array(F.lit(-1)), "keys")).alias("key")).groupBy("place", "key").count()

    table_of = F.array(*(F.lit(table) for table, _ in names))
    column_of = F.array(*(F.lit(column) for _, column in names))
    totals = pairs.where("key = -1").select("place", F.col("count").alias("n_values"))
    shared = pairs.where("key >= 0").join(totals, "place").where(table_of[F.col("place")] != table_of[F.col("key")])
    return shared.select(
        table_of[F.col("place")].alias("table_name"), column_of[F.col("place")].alias("column_name"),
        table_of[F.col("key")].alias("key_table"), column_of[F.col("key")].alias("key_column"),
        "n_values", (F.col("n_values") - F.col("count")).alias("n_missing"),
    )


def codes(df: DataFrame) -> list[Column]:
    """A 64-bit hash of each column, in which null differs from every value."""
    return [F.xxhash64(F.col(f"`{c}`"), F.col(f"`{c}`").isNull()).alias(f"code{i}") for i, c in enumerate(df.columns)]


def agreements(rows: list[Row]) -> set[frozenset[int]]:
    """Places of the columns in which two of the rows of :func:`codes` agree, for every two of them."""
    table = np.array([tuple(row) for row in rows], np.int64)
    found: set[bytes] = set()
    for i in range(1, len(table)):
        alike = np.packbits(table[:i] == table[i], axis=1)
        found.update(alike.view(f"V{alike.shape[1]}").ravel().tolist())
    return {frozenset(np.flatnonzero(np.unpackbits(np.frombuffer(alike, np.uint8))).tolist()) for alike in found}


def narrowed(keys: set[frozenset[int]], agreed: set[frozenset[int]], n_columns: int) -> set[frozenset[int]]:
    """The minimal column sets that contain one of ``keys`` and lie within none of ``agreed``."""
    for alike in sorted(agreed, key=len, reverse=True):
        refuted = {key for key in keys if key <= alike}
        keys = keys - refuted
        longer = {key | {c} for key in refuted for c in range(n_columns) if c not in alike}
        keys |= {key for key in longer if not any(other <= key for other in keys)}
    return keys


def hashed(df: DataFrame, sets: Mapping[int, frozenset[int]], *kept: str) -> DataFrame:
    """A row per row and column set: the set's number ``place``, one ``hash`` of its values, and the codes ``kept``."""
    entries = (F.struct(F.lit(i).alias("place"), F.xxhash64(F.lit(i), *(f"code{c}" for c in sorted(s))).alias("hash")) for i, s in sets.items())
    return df.select(*codes(df)).select(*kept, F.inline(F.array(*entries)))


def shared_values(df: DataFrame, sets: list[frozenset[int]]) -> tuple[set[frozenset[int]], set[frozenset[int]]]:
    """Test column sets on all rows: what rows that share values in one agree in, and the sets whose such rows were all seen.

    One scan gives every row a hash per set, so the shuffle carries hashes alone,
    whatever the columns hold. Of the rows that share a hash, ``SHARED_ROWS`` a set
    are fetched as codes; a set without any is among those seen in full.
    """
    numbered = dict(enumerate(sets))
    by_place = Window.partitionBy("place")
    repeated = hashed(df, numbered).groupBy("place", "hash").agg(F.count("*").alias("n")).where("n > 1")
    repeated = repeated.withColumn("nth", F.row_number().over(by_place.orderBy("n", "hash"))).where(F.col("nth") <= SHARED_ROWS).collect()
    n_rows = Counter()
    for r in repeated:
        n_rows[r.place] += r.n
    seen = {s for i, s in numbered.items() if n_rows[i] <= SHARED_ROWS}
    if not repeated:
        return set(), seen

    wanted = df.sparkSession.createDataFrame([(r.place, r.hash) for r in repeated], "place int, hash long")
    row = [f"code{i}" for i in range(len(df.columns))]
    met = hashed(df, {i: numbered[i] for i in n_rows}, *row).join(F.broadcast(wanted), ["place", "hash"])
    met = met.withColumn("nth", F.row_number().over(by_place.orderBy("hash"))).where(F.col("nth") <= SHARED_ROWS)
    alike: dict[int, list[Row]] = defaultdict(list)
    for place, *values in met.select("place", *row).collect():
        alike[place].append(values)
    return set().union(*map(agreements, alike.values())), seen


def minimal_keys(df: DataFrame) -> list[tuple[str, ...]]:
    """All minimal sets of columns that identify the rows, null being equal to null.

    Two rows that agree in some columns rule out every set within these. What is
    tested on the whole table are only the smallest sets that no two known rows
    rule out. Each turns out to be a key, or gives rows that rule it out and
    most of the sets around it. Once all rows that share values in a set are known,
    larger sets need no test. A table in which a whole row occurs twice has no key;
    in one with a single row, or none, every column is a key.
    """
    n_columns = len(df.columns)
    first = agreements(df.limit(EVIDENCE_ROWS).select(*codes(df)).collect())
    keys = narrowed({frozenset([c]) for c in range(n_columns)}, first, n_columns)
    seen: set[frozenset[int]] = set()
    while untested := [key for key in keys if not any(key >= s for s in seen)]:
        agreed, seen_now = shared_values(df, sorted(untested, key=sorted))
        seen |= seen_now
        keys = narrowed(keys, agreed, n_columns)
    return [tuple(df.columns[c] for c in key) for key in sorted(map(sorted, keys), key=lambda key: (len(key), key))]


def key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`minimal_keys` of several tables: ``table_name``, ``key_columns`` and ``n_columns``."""
    spark = next(iter(tables.values())).sparkSession
    found = [(name, ",".join(key), len(key)) for name, df in tables.items() for key in minimal_keys(df)]
    return spark.createDataFrame(found, "table_name string, key_columns string, n_columns int")
