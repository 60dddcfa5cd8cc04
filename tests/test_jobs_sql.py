"""Every job that has reference SQL, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.duck import assert_same
from wharf.jobs import catalog, dimension, ingest, reports, sales, tables

CASES = [
    (catalog.find_varbinary_tables, catalog.VARBINARY_TABLES_SQL),
    (catalog.find_plain_tables, catalog.PLAIN_TABLES_SQL),
    (catalog.classify_table_routes, catalog.TABLE_ROUTES_SQL),
    (catalog.binary_column_inventory, catalog.BINARY_COLUMNS_SQL),
    (catalog.catalog_route_summary, catalog.ROUTE_SUMMARY_SQL),
    (catalog.catalog_name_collisions, catalog.NAME_COLLISIONS_SQL),
    (catalog.catalog_column_scan, catalog.CATALOG_SCAN_SQL),
    (catalog.filter_and_or, catalog.AND_OR_SQL),
    (catalog.split_column_bounds, catalog.SPLIT_BOUNDS_SQL),
    (ingest.warehouse_build, ingest.BUILD_SQL),
    (ingest.ingest_plain_tables, ingest.PLAIN_INGEST_SQL),
    (ingest.ingest_varbinary_tables, ingest.VARBINARY_INGEST_SQL),
    (ingest.ingest_blob_tables, ingest.BLOB_INGEST_SQL),
    (ingest.ingest_reconciliation, ingest.RECONCILIATION_SQL),
    (ingest.binary_roundtrip_check, ingest.BINARY_ROUNDTRIP_SQL),
    (ingest.column_type_override, ingest.COLUMN_TYPE_OVERRIDE_SQL),
    (ingest.blob_size_profile, ingest.BLOB_SIZE_PROFILE_SQL),
    (tables.project_columns, tables.PROJECT_SQL),
    (tables.filter_equals, tables.FILTER_EQUALS_SQL),
    (tables.filter_like, tables.FILTER_LIKE_SQL),
    (tables.filter_not_like, tables.FILTER_NOT_LIKE_SQL),
    (tables.anti_join_not_in, tables.NOT_IN_SQL),
    (tables.select_distinct, tables.DISTINCT_SQL),
    (tables.table_scan, tables.TABLE_SCAN_SQL),
    (tables.create_table_as_select, tables.CTAS_SQL),
    (tables.insert_values, tables.INSERT_VALUES_SQL),
    (tables.table_preview, tables.PREVIEW_SQL),
    (tables.replace_table, tables.REPLACE_SQL),
    (dimension.scd1_upsert_address, dimension.ADDRESS_UPSERT_SQL),
    (dimension.scd1_replace_where_address, dimension.ADDRESS_REPLACE_WHERE_SQL),
    (dimension.change_set_latest_per_key, dimension.WINNERS_SQL),
    (dimension.change_set_quarantine, dimension.QUARANTINE_SQL),
    (dimension.scd1_change_summary, dimension.CHANGE_SUMMARY_SQL),
    (dimension.change_key_conflicts, dimension.KEY_CONFLICTS_SQL),
    (dimension.late_change_report, dimension.LATE_CHANGES_SQL),
    (dimension.duplicate_change_rows, dimension.DUPLICATE_ROWS_SQL),
    (dimension.dimension_scd1_update, dimension.ADDRESS_UPSERT_SQL),
    (dimension.culture_scd1_refresh, dimension.CULTURE_REFRESH_SQL),
    (dimension.change_text_anomalies, dimension.TEXT_ANOMALIES_SQL),
    (dimension.scd1_rerun_check, dimension.RERUN_CHECK_SQL),
    (dimension.culture_scd1_keyed, dimension.CULTURE_KEYED_SQL),
    (dimension.stamp_modified_time, dimension.STAMP_SQL),
    (dimension.source_timezone_utc, dimension.TIMEZONE_SQL),
    (reports.sales_by_product_month, reports.SALES_BY_PRODUCT_MONTH_SQL),
    (reports.sales_by_territory_year, reports.SALES_BY_TERRITORY_YEAR_SQL),
    (reports.top_products_by_revenue, reports.TOP_PRODUCTS_SQL),
    (reports.orphan_order_lines, reports.ORPHAN_LINES_SQL),
    (reports.hot_key_report, reports.HOT_KEYS_SQL),
    (reports.photo_duplicate_content, reports.PHOTO_DUPLICATES_SQL),
    (reports.import_partition_ranges, reports.PARTITION_RANGES_SQL),
    (reports.products_bought_together, reports.BOUGHT_TOGETHER_SQL),
    (sales.sales_star_build, sales.SALES_STAR_SQL),
    (dimension.address_history_scd2, dimension.ADDRESS_HISTORY_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, job, sql, folder_name):
    from tests.conftest import data_folder

    folder = data_folder(folder_name)
    assert_same(job(spark, folder), sql, folder)


def test_schema_conformance_after_build(spark, small):
    rows = ingest.schema_conformance_check(spark, small).collect()
    assert len(rows) == 70
    assert {r["status"] for r in rows} == {"ok"}
    types = {(r["table_name"], r["column_name"]): r["warehouse_type"] for r in rows}
    assert types[("document_file", "document")] == "string"
    assert types[("order_header", "subtotal")] == "decimal(19,4)"
    assert types[("address", "modifieddate")] == "timestamp_ntz"


def test_culture_refresh_and_keyed_update_differ_only_in_ar_rows(spark, small):
    from tests.duck import rows

    refreshed = rows(dimension.culture_scd1_refresh(spark, small))
    keyed = rows(dimension.culture_scd1_keyed(spark, small))
    assert sum(refreshed.values()) == 30 and sum(keyed.values()) == 36
    assert refreshed - keyed == {}
    assert all("ar" in r[0] for r in (keyed - refreshed).elements())


def test_storage_report_after_build(spark, small):
    import duckdb

    report = {r["table_name"]: r for r in ingest.warehouse_storage_report(spark, small).collect()}
    assert sorted(report) == ["address", "culture", "document_file", "order_detail", "order_header", "product", "product_photo"]
    for table, r in report.items():
        exact = duckdb.sql(f"SELECT count(*) FROM '{small}/{table}.parquet'").fetchall()[0][0]
        assert r["row_count"] == exact
        assert r["n_files"] >= 1 and r["bytes"] > 0


def test_checks_read_a_named_build_without_another_copy(spark, small, db):
    built = {r.table_name: r.row_count for r in ingest.warehouse_build(spark, small, db).collect()}
    databases = {d.name for d in spark.catalog.listDatabases()}
    checked = ingest.ingest_reconciliation(spark, small, db).collect()
    assert {r.table_name: r.warehouse_rows for r in checked} == built and all(r.matches for r in checked)
    assert {r.n_mismatch for r in ingest.binary_roundtrip_check(spark, small, db).collect()} == {0}
    assert {d.name for d in spark.catalog.listDatabases()} == databases


def test_pairs_of_a_huge_order(spark):
    from wharf.operators.reports import bought_together

    lines = spark.range(60).selectExpr("1L AS salesorderid", "id AS productid").union(spark.createDataFrame([(2, 3), (2, 4), (2, 4), (3, 9)], "a long, b long"))
    got = {(r.product_a, r.product_b): (r.n_orders, r.lift) for r in bought_together(lines, part_products=7).collect()}
    assert len(got) == 60 * 59 // 2
    assert got.pop((3, 4)) == (2, 1.5) and got[(0, 9)] == (1, 1.5) and {n for n, _ in got.values()} == {1}
