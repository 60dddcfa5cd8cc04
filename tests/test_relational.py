"""NOT IN with SQL NULL semantics, compared with Spark SQL's own NOT IN."""

from __future__ import annotations

import pytest

from wharf.operators.relational import not_in


@pytest.mark.parametrize(
    "right, expected",
    [([1], [2]), ([1, None], []), ([], [1, 2, None])],
)
def test_not_in_null_semantics(spark, right, expected):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    r = spark.createDataFrame([(v,) for v in right], "k int")
    got = sorted((row["k"] for row in not_in(left, "k", r, "k").collect()), key=lambda v: (v is None, v))
    assert got == expected
    left.createOrReplaceTempView("l_keys")
    r.createOrReplaceTempView("r_keys")
    sql = spark.sql("SELECT k FROM l_keys WHERE k NOT IN (SELECT k FROM r_keys)").collect()
    assert sorted((row["k"] for row in sql), key=lambda v: (v is None, v)) == got


def test_not_in_plans_no_nested_loop(spark):
    left = spark.range(1000).withColumnRenamed("id", "k")
    right = spark.range(0, 1000, 2).withColumnRenamed("id", "k")
    plan = not_in(left, "k", right, "k")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan
    assert not_in(left, "k", right, "k").count() == 500
