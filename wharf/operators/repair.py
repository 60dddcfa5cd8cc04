"""Finding and repairing the rows in which a warehouse table has drifted from its source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.session import run_token
from wharf.sources import warehouse

# Ranges that a range is cut into, and that may be open at a time.
FAN = 64
MOST_RANGES = 1024
# Ranges with no more rows than this are compared row by row.
FEW_ROWS = 100_000


def row_hash(columns: list[str]) -> Column:
    values = [F.col(f"`{c}`") for c in columns]
    return F.xxhash64(*values, *(v.isNull() for v in values))


def differing_ranges(source: DataFrame, copy: DataFrame, key: str) -> Column | None:
    """A condition on ``key`` that holds for every row that differs, and for few others; None if no row does.

    Both tables are summed up by key ranges: rows and row hashes of the source
    count as positive, those of the copy as negative, so a range in which they
    agree adds up to zero. Only ranges that don't are cut into smaller ones, until
    they hold few rows. One row per range crosses the network, whatever the
    tables' sizes.
    """
    sides = source.withColumn("_side", F.lit(1)).unionByName(copy.withColumn("_side", F.lit(-1)))
    lowest, highest = sides.agg(F.min(key), F.max(key)).first()
    if lowest is None:
        return None if sides.isEmpty() else F.lit(True)
    width = 1
    while width * FAN <= highest - lowest:
        width *= FAN
    condition = F.lit(True)
    hashed = F.col("_side") * row_hash(source.columns).cast("decimal(20,0)")
    while True:
        # Rows without a key are a range of their own.
        place = F.coalesce(F.floor((F.col(key) - F.lit(lowest)) / F.lit(width)), F.lit(-1))
        sums = sides.where(condition).groupBy(place.alias("place")).agg(
            F.sum("_side").alias("rows"), F.sum(hashed).alias("hashes"), F.count("*").alias("n")
        )
        differing = sums.where("rows <> 0 or hashes <> 0").select("place", "n").collect()
        if not differing:
            return None
        places = sorted(r.place for r in differing)
        condition = place.isin(places)
        if places[0] >= 0:  # bounds that a file's statistics can be checked against
            condition &= F.col(key).between(lowest + places[0] * width, lowest + (places[-1] + 1) * width - 1)
        if width == 1 or len(places) * FAN > MOST_RANGES * FAN or sum(r.n for r in differing) <= FEW_ROWS:
            return condition
        width //= FAN


def row_differences(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ, with ``difference``, ``warehouse_rows`` and the source's ``row``.

    ``difference`` is missing (source only), extra (copy only), repeated (in both,
    several times in the copy) or changed. Columns compare exactly, null equal to
    null. Keys are unique and not null in the source.
    """
    suspect = differing_ranges(source, copy, key)
    suspect = F.lit(False) if suspect is None else suspect
    names = [f"`{c}`" for c in source.columns]
    wanted = source.where(suspect).select(F.col(key), F.struct(*names).alias("row"))
    held = copy.where(suspect).groupBy(key).agg(F.count("*").alias("n"), F.min(F.struct(*names)).alias("held"))
    difference = (
        F.when(F.col("n").isNull(), "missing").when(F.col("row").isNull(), "extra").when(F.col("n") > 1, "repeated")
        .when(~F.col("row").eqNullSafe(F.col("held")), "changed")
    )
    both = wanted.join(held, key, "full").withColumn("difference", difference).where("difference is not null")
    return both.select(key, "difference", F.coalesce("n", F.lit(0)).alias("warehouse_rows"), "row")


def repair_table(spark: SparkSession, table: str, source: DataFrame, key: str) -> DataFrame:
    """Make ``table`` agree with ``source`` again, and return what differed.

    Only the rows that differ are taken from the source; all others stay as they
    are. What is found is added to the log ``<table>_repairs`` before anything
    changes, and the old table stays until the repaired one is complete, so a
    rerun after a stop finds and repairs what was left. A second run finds nothing.
    """
    warehouse.recover(spark, table)
    run, log = run_token(), f"{table}_repairs"
    found = row_differences(source, spark.table(table), key).withColumn("run", F.lit(run))
    warehouse.load(found, log, "append")
    logged = spark.table(log).where(F.col("run") == run)
    if not logged.isEmpty():
        listed = logged.select(F.col(key).alias("_listed"))
        right = logged.where("row is not null").select("row.*")
        warehouse.replace_table(
            spark, table, lambda copy: copy.join(listed, F.col(key).eqNullSafe(F.col("_listed")), "left_anti").unionByName(right)
        )
    return logged.select(key, "difference", "warehouse_rows")
