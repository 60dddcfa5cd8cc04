"""Range predicates of a parallel JDBC read: every row read by exactly one range.

No database is started; the predicates are checked as Spark SQL filters over
a view with the same key values.
"""

from __future__ import annotations

import pytest

from wharf.sources.jdbc import JdbcSource, point_predicates, split_predicates


@pytest.mark.parametrize("lo, hi, parts", [(1, 100, 4), (5, 5, 4), (-10, 3, 3), (0, 2**40, 7)])
def test_each_row_in_exactly_one_range(spark, lo, hi, parts):
    keys = [None, lo - 1, lo, (lo + hi) // 2, hi, hi + 1]
    spark.createDataFrame([(k,) for k in keys], "k bigint").createOrReplaceTempView("split_keys")
    preds = split_predicates("k", lo, hi, parts)
    assert len(preds) == parts
    hits = [spark.sql(f"SELECT count(*) FROM split_keys WHERE {p}").first()[0] for p in preds]
    assert sum(hits) == len(keys)


def test_credentials_stay_out_of_repr():
    # Made-up credentials for the test.
    src = JdbcSource("jdbc:mysql://db/shop", {"user": "etl", "password": "made-up-secret"})
    assert "made-up-secret" not in repr(src)


def test_point_predicates_split_skewed_keys(spark):
    keys = [None] + [7] * 50 + list(range(100, 150))
    spark.createDataFrame([(k,) for k in keys], "k bigint").createOrReplaceTempView("skewed_keys")
    preds = point_predicates("k", [7, 7, 120, 130])
    hits = [spark.sql(f"SELECT count(*) FROM skewed_keys WHERE {p}").first()[0] for p in preds]
    assert hits == [1, 70, 10, 20]
    assert sum(hits) == len(keys)
