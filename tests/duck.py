"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import decimal
import glob
import os
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def connect(folder: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def assert_same(df, sql: str, folder: str) -> None:
    con = connect(folder)
    rel = con.execute(sql)
    expected_cols = [d[0].lower() for d in rel.description]
    expected = Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
    assert [c.lower() for c in df.columns] == expected_cols
    got = rows(df)
    assert got == expected, (
        f"{sum(got.values())} vs {sum(expected.values())} rows; "
        f"spark only {list((got - expected).elements())[:3]}; duckdb only {list((expected - got).elements())[:3]}"
    )
