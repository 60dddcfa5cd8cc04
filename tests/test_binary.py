"""Binary values as hexadecimal text: exact, lossless, no line breaks."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wharf.functions.binary import binary_as_hex, content_key, override_types

SCHEMA = "id int, large binary, thumb binary, note string"


def _payloads(spark):
    rows = [
        (1, bytes([0x00, 0xFF, 0x10]), bytes([0x0A, 0x01]), "a\nb"),  # not valid UTF-8
        (2, None, b"", None),
        (3, bytes([0xAB]) * 100, bytes([0x00]), "x\x01y"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_hex_conversion_of_payloads(spark):
    out = {r["id"]: r for r in override_types(_payloads(spark), binary="hex").collect()}
    assert (out[1]["large"], out[1]["thumb"], out[1]["note"]) == ("00FF10", "0A01", "a\nb")
    assert (out[2]["large"], out[2]["thumb"], out[2]["note"]) == (None, "", None)
    assert out[3]["large"] == "AB" * 100 and "\n" not in out[3]["large"]
    assert out[3]["note"] == "x\x01y"


def test_keep_mode_and_column_order(spark):
    df = _payloads(spark)
    kept = override_types(df, binary="keep")
    assert kept.schema == df.schema
    typed = override_types(df, types={"id": "bigint"}, binary_columns=["thumb"])
    assert [f.simpleString() for f in typed.schema.fields] == ["id:bigint", "large:binary", "thumb:string", "note:string"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.binary(max_size=300)), min_size=1, max_size=20))
def test_unhex_restores_bytes(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, b binary")
    back = df.select("i", "b", F.unhex(binary_as_hex("b")).alias("r")).collect()
    for row in back:
        assert (None if row["b"] is None else bytes(row["b"])) == (None if row["r"] is None else bytes(row["r"]))


def test_content_key_separates_and_matches(spark):
    big = bytes(range(256)) * 3
    rows = [(1, big), (2, big), (3, big[:-1] + b"\x00"), (4, b"short"), (5, b"short"), (6, None), (7, b"")]
    df = spark.createDataFrame(rows, "i int, b binary").select("i", content_key("b").alias("k"))
    keys = {r["i"]: (None if r["k"] is None else bytes(r["k"])) for r in df.collect()}
    assert keys[1] == keys[2] and keys[1] != keys[3]
    assert keys[4] == keys[5] and keys[4] != keys[1]
    assert keys[6] is None and keys[7] is not None
    assert len(keys[1]) == 32
