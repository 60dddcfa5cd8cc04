"""Wall-clock timestamps stay wall-clock whatever the session time zone."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from wharf.functions.time import hours_between, ntz_literal, run_time, stamp, to_utc


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_hours_between_ignores_daylight_saving(new_york):
    # 2024-03-10 02:00 does not exist in New York; wall-clock difference is still 24 h.
    df = new_york.createDataFrame(
        [(datetime(2024, 3, 9, 12, 0), datetime(2024, 3, 10, 12, 0)), (datetime(2024, 1, 1, 0, 0, 30), datetime(2024, 1, 1, 0, 0))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = [r[0] for r in df.select(hours_between("a", "b")).collect()]
    assert got == [24.0, -30 / 3600]


def test_literals_do_not_shift(new_york):
    row = new_york.range(1).select(ntz_literal("2025-06-01 00:00:00").alias("t"), ntz_literal(datetime(2025, 6, 1)).alias("u")).first()
    assert row["t"] == row["u"] == datetime(2025, 6, 1)


def test_stamp_keeps_order_and_sets_one_time(spark):
    df = spark.createDataFrame([("a", datetime(2020, 1, 1)), ("b", None)], "k string, modifieddate timestamp_ntz")
    out = stamp(df, "modifieddate", "2025-06-01 00:00:00")
    assert out.columns == ["k", "modifieddate"]
    assert {r["modifieddate"] for r in out.collect()} == {datetime(2025, 6, 1)}
    assert run_time(None).tzinfo is None


def test_to_utc_from_sao_paulo(new_york):
    df = new_york.createDataFrame([(datetime(2024, 1, 1, 21, 30), None)], "a timestamp_ntz, b timestamp_ntz")
    row = to_utc(df, ["a", "b"], "America/Sao_Paulo").first()
    assert row["a"] == datetime(2024, 1, 2, 0, 30) and row["b"] is None
    assert to_utc(df, ["a"], "America/Sao_Paulo").schema["a"].dataType.simpleString() == "timestamp_ntz"
    assert df.select(F.col("a")).first()[0] == datetime(2024, 1, 1, 21, 30)
