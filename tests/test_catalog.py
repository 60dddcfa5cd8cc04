"""Catalog analyses on hand-made catalog rows, including the traps of name-only matching."""

from __future__ import annotations

from wharf.plans import catalog as plans

CATALOG_COLUMNS = (
    "table_schema string, table_name string, column_name string, ordinal_position int, "
    "column_type string, data_type string, is_nullable string, column_key string, character_maximum_length bigint"
)

ROWS = [
    ("shop", "culture", "cultureid", 1, "varchar(6)", "varchar", "NO", "PRI", 6),
    ("shop", "culture", "name", 2, "varchar(50)", "varchar", "NO", "", 50),
    ("shop", "address", "id", 1, "int", "int", "NO", "PRI", None),
    ("shop", "address", "rowguid", 2, "varbinary(16)", "varbinary", "NO", "UNI", 16),
    ("shop", "device", "fingerprint", 1, "varbinary(32)", "VARBINARY", "NO", "PRI", 32),
    ("shop", "document", "Document", 1, "longblob", "longblob", "YES", "", None),
    ("shop", "productphoto", "LargePhoto", 1, "blob", "blob", "YES", "", None),
    ("shop", "productphoto", "ThumbNailPhoto", 2, "blob", "Blob", "YES", "", None),
    ("shop", "mixed", "rowguid", 1, "varbinary(16)", "varbinary", "NO", "", 16),
    ("shop", "mixed", "body", 2, "mediumblob", "mediumblob", "YES", "", None),
    ("shop", "digest", "sha", 1, "binary(20)", "binary", "NO", "PRI", 20),
    ("shop", "ticket", "state", 1, "enum('open','closed','varbinary')", "enum", "NO", "", 9),
    ("shop", "orders", "k1", 1, "int unsigned", "int", "NO", "PRI", None),
    ("shop", "orders", "k2", 2, "int", "int", "NO", "PRI", None),
    ("shop", "orders", "amount", 3, "decimal(19,4)", "decimal", "NO", "", None),
    ("other", "culture", "rowguid", 1, "varbinary(16)", "varbinary", "NO", "", 16),
]


def _catalog(spark):
    return spark.createDataFrame(ROWS, CATALOG_COLUMNS)


def _pairs(df):
    return sorted((r["table_schema"], r["table_name"]) for r in df.collect())


def test_varbinary_tables_by_declared_type(spark):
    got = _pairs(plans.find_varbinary_tables(_catalog(spark), "shop"))
    assert got == [("shop", "address"), ("shop", "device"), ("shop", "mixed")]


def test_plain_tables_judged_by_their_own_schema(spark):
    got = _pairs(plans.find_plain_tables(_catalog(spark), "shop"))
    # culture stays plain although a same-named table elsewhere has varbinary;
    # binary(n) and an enum mentioning varbinary do not disqualify.
    assert got == [("shop", "culture"), ("shop", "digest"), ("shop", "orders"), ("shop", "ticket")]


def test_routes_precedence(spark):
    routes = {(r["table_schema"], r["table_name"]): r["route"] for r in plans.classify_table_routes(_catalog(spark)).collect()}
    assert routes[("shop", "mixed")] == "blob"
    assert routes[("shop", "productphoto")] == "blob"
    assert routes[("shop", "address")] == "varbinary"
    assert routes[("shop", "digest")] == "plain"
    assert routes[("other", "culture")] == "varbinary"
    assert routes[("shop", "culture")] == "plain"
    assert len(routes) == 10


def test_binary_inventory_lower_cases_type(spark):
    inv = plans.binary_column_inventory(_catalog(spark), "shop").collect()
    got = sorted((r["table_name"], r["column_name"], r["data_type"]) for r in inv)
    assert ("digest", "sha", "binary") in got
    assert ("productphoto", "ThumbNailPhoto", "blob") in got
    assert ("device", "fingerprint", "varbinary") in got
    assert all(t != "ticket" for t, _, _ in got)
    assert len(got) == 8


def test_route_summary_counts(spark):
    rows = {r["table_schema"]: r for r in plans.catalog_route_summary(_catalog(spark)).collect()}
    shop = rows["shop"]
    # plain: culture, digest, ticket, orders; varbinary: address, device; blob: document, productphoto, mixed
    assert (shop["n_tables"], shop["n_plain"], shop["n_varbinary"], shop["n_blob"]) == (9, 4, 2, 3)
    assert shop["n_columns"] == 15
    assert shop["n_binary_columns"] == 8
    assert rows["other"]["n_tables"] == 1


def test_name_collisions(spark):
    got = {r["table_name"]: (r["n_schemas"], list(r["routes"])) for r in plans.catalog_name_collisions(_catalog(spark)).collect()}
    assert got == {"culture": (2, ["plain", "varbinary"])}


def test_type_plan(spark):
    plan = {r["column_name"]: r for r in plans.column_type_plan(_catalog(spark), "shop").collect()}
    assert plan["rowguid"]["overridden"] and plan["rowguid"]["target_type"] == "string"
    assert plan["sha"]["overridden"]
    assert not plan["state"]["overridden"] and plan["state"]["target_type"] == "string"
    assert plan["amount"]["target_type"] == "decimal(19,4)"
    assert plan["k1"]["target_type"] == "bigint"
    assert plan["k2"]["target_type"] == "int"
    assert plan["state"]["source_type"] == "enum('open','closed','varbinary')"


def test_integer_primary_keys_skip_composite_and_text(spark):
    got = sorted((r["table_name"], r["key_column"]) for r in plans.integer_primary_keys(_catalog(spark), "shop").collect())
    assert got == [("address", "id")]
