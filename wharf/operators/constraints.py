"""Checks of the constraints that a source catalog declares and warehouse tables do not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions.binary import content_key
from wharf.operators.combine import union_all
from wharf.plans.catalog import in_schema

COUNTS = ["n_values", "n_null", "n_repeated", "max_length", "n_too_long"]


def constraint_violations(spark: SparkSession, source, catalog: DataFrame, schema: str) -> DataFrame:
    """One row per catalog column of a schema, with the values that break its constraints.

    ``n_null`` counts NULLs in NOT NULL columns, ``n_repeated`` the surplus
    values of unique columns and single-column primary keys, ``n_too_long`` the
    values over the declared length (code points of text, bytes of binary
    columns). Text compares exactly. Each table is read once for all lengths
    and counts; each unique column once more for its distinct values.
    """
    columns: dict[str, list] = {}
    for c in in_schema(catalog, schema).collect():
        columns.setdefault(c["table_name"], []).append(c)
    parts = []
    for table, declared in sorted(columns.items()):
        df = source.read(spark, table)
        fields = {f.name.lower(): f for f in df.schema.fields}
        single_key = sum(c["column_key"] == "PRI" for c in declared) == 1
        totals, rows = [], []
        for i, c in enumerate(declared):
            field = fields[c["column_name"].lower()]
            value = F.col(f"`{field.name}`")
            sized = isinstance(field.dataType, (T.StringType, T.BinaryType))
            length = F.length(value) if sized else F.lit(None).cast("int")
            limit = F.lit(c["character_maximum_length"]).cast("long")
            checked = c["is_nullable"] == "NO"
            totals += [
                F.count(value).alias(f"n_values{i}"),
                F.count(F.when(value.isNull() & F.lit(checked), 1)).alias(f"n_null{i}"),
                F.max(length).cast("long").alias(f"max_length{i}"),
                F.count(F.when(length > limit, 1)).alias(f"n_too_long{i}"),
            ]
            name = F.lit(field.name.lower()).alias("column_name")
            counts = [(F.lit(0).cast("long") if n == "n_repeated" else F.col(f"{n}{i}")).alias(n) for n in COUNTS]
            rows.append(F.struct(name, *counts))
            if c["column_key"] == "UNI" or (c["column_key"] == "PRI" and single_key):
                distinct = F.countDistinct(content_key(value) if isinstance(field.dataType, T.BinaryType) else value)
                none = F.lit(0).cast("long")
                parts.append(
                    df.agg((F.count(value) - distinct).alias("n")).select(
                        F.lit(table.lower()).alias("table_name"), name, none.alias("n_values"), none.alias("n_null"),
                        F.col("n").alias("n_repeated"), F.lit(None).cast("long").alias("max_length"), none.alias("n_too_long"),
                    )
                )
        parts.append(df.agg(*totals).select(F.lit(table.lower()).alias("table_name"), F.inline(F.array(*rows))))
    combined = [(F.max if n == "max_length" else F.sum)(n).alias(n) for n in COUNTS]
    return union_all(parts).groupBy("table_name", "column_name").agg(*combined)
