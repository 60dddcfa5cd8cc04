"""Physical plans keep the properties that matter at scale: pushed filters, pruned columns,
map-side partial aggregation, no nested-loop joins."""

from __future__ import annotations

import pytest

from wharf.jobs import dimension, reports, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_substring_filter_reaches_the_scan(spark, small):
    plan = _plan(tables.filter_like(spark, small))
    assert "StringContains(city,ar)" in plan


def test_equality_filter_reaches_the_scan(spark, small):
    assert "EqualTo(status,5)" in _plan(tables.filter_equals(spark, small))


def test_projection_reads_only_its_columns(spark, small):
    plan = _plan(tables.project_columns(spark, small))
    assert "ReadSchema: struct<productid:bigint,name:string,listprice:decimal(19,4)>" in plan


def test_orphan_check_reads_three_columns_of_the_lines(spark, small):
    plan = _plan(reports.orphan_order_lines(spark, small))
    assert "ReadSchema: struct<salesorderdetailid:bigint,salesorderid:bigint,productid:bigint>" in plan


@pytest.mark.parametrize(
    "job, partial",
    [
        (dimension.change_set_latest_per_key, "partial_max"),
        (reports.hot_key_report, "partial_count"),
        (reports.sales_by_territory_year, "partial_sum"),
        (reports.top_products_by_revenue, "partial_sum"),
    ],
)
def test_aggregations_combine_map_side(spark, small, job, partial):
    assert partial in _plan(job(spark, small))


@pytest.mark.parametrize(
    "job",
    [tables.anti_join_not_in, reports.orphan_order_lines, dimension.scd1_upsert_address, dimension.late_change_report],
)
def test_no_nested_loop_or_cartesian_joins(spark, small, job):
    plan = _plan(job(spark, small))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_top_products_never_broadcasts_the_product_table(spark, small):
    plan = _plan(reports.top_products_by_revenue(spark, small))
    broadcasts = plan.split("BroadcastExchange")[1:]
    assert broadcasts
    for b in broadcasts:
        head = b.split("BroadcastExchange")[0]
        assert "TakeOrderedAndProject" in head or "LeftSemi" in head
