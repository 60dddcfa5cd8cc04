"""Small, gap-free warehouse keys that never change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.sources import warehouse

LOADS = "wharf.loads"
LOAD = "first_load"


def assign_keys(spark: SparkSession, table: str, rows: DataFrame, id_col: str, key_col: str, load: int) -> DataFrame:
    """Give every new ``id_col`` of a load the next free ``key_col``, and return the key table.

    Loads are numbered from 1 and come in order. After each, the keys are exactly 1
    to the number of ids so far. New ids get theirs in ascending order, so a
    load that stopped and runs again gives the same keys; one that was finished
    is left alone. Null ids get no key, repeated ones a single key.

    New ids are sorted by ranges over many tasks and stored with their place in
    their task. The rows of each task before it make up the rest of a key: a sum
    over one count per task. Each load is a partition of the key table, and
    older ones are never written again.
    """
    warehouse.recover(spark, table)
    if not warehouse.table_exists(spark, table):
        types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
        empty = spark.createDataFrame([], f"`{id_col}` {types[id_col]}, `{key_col}` long, {LOAD} int")
        warehouse.create_table(empty, table, {LOADS: "0"}, partition_by=[LOAD])
    done = int(warehouse.table_properties(spark, table)[LOADS])
    if load <= done:
        return spark.table(table)
    if load > done + 1:
        raise ValueError(f"load {load} follows {done} in {table}; those between are missing")

    known = spark.table(table).where(F.col(LOAD) < load)
    new = rows.select(id_col).where(F.col(id_col).isNotNull()).distinct().join(known.select(id_col), id_col, "left_anti")
    dealt = new.repartitionByRange(id_col).sortWithinPartitions(id_col).withColumn("_at", F.monotonically_increasing_id())
    stored = warehouse.changes_name(table)
    warehouse.create_table(dealt, stored, {warehouse.ROLE: "changes"})
    # The upper bits of _at number the task, the lower 33 the row in it.
    placed = spark.table(stored).select(id_col, F.shiftright("_at", 33).alias("_task"), F.col("_at").bitwiseAND((1 << 33) - 1).alias("_place"))
    counts = placed.groupBy("_task").count()
    before = F.sum("count").over(Window.orderBy("_task")) - F.col("count") + known.count()
    numbered = placed.join(counts.select("_task", before.alias("_before")), "_task")
    keys = numbered.select(id_col, (F.col("_before") + F.col("_place") + 1).alias(key_col), F.lit(load).alias(LOAD))
    with warehouse.session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        keys.write.insertInto(table, overwrite=True)
    warehouse.set_properties(spark, table, {LOADS: str(load)})
    warehouse.drop_owned(spark, stored)
    return spark.table(table)
