"""Warehouse tables: load, create-as-select, insert, preview and safe replacement.

Every write names its format (Parquet) and its save mode. A table is replaced
through a stage: the new rows are written in full to ``<name>__stage``, the
old table is renamed to ``<name>__backup``, the stage is renamed to the final
name and the backup is dropped. At every moment the old or the new rows sit
under a known name, so a rerun can always recover (:func:`recover`). Stage
and backup tables carry a ``wharf.role`` table property; only tables bearing
it are ever dropped by this module.

The renames are catalog operations. They are quick on HDFS-like file
systems; on object stores a rename copies files, so there the same protocol
is better run against a table format with atomic swaps.
"""

from __future__ import annotations

import re
from contextlib import contextmanager
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wharf.session import run_token

ROLE = "wharf.role"
ROW_COUNT = "wharf.row_count"
FORMAT = "parquet"
# Parquet compression of every warehouse write: zstd stores hexadecimal text
# of binary columns at about the size of the original bytes (snappy leaves
# it near twice that).
CODEC = "zstd"


def quote_name(name: str) -> str:
    """Back-quote each part of a possibly qualified table name."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def stage_name(name: str) -> str:
    return f"{name}__stage"


def merge_name(name: str) -> str:
    """The table that holds rewritten partitions until they are all in place."""
    return f"{name}__merge"


def changes_name(name: str) -> str:
    return f"{name}__changes"


def backup_name(name: str) -> str:
    return f"{name}__backup"


@dataclass(frozen=True)
class Buckets:
    """Hash-bucketed layout of a table: ``count`` buckets on ``columns``.

    A dimension stored bucketed by its key is read already partitioned by
    that key, so joining it with a change set on the key shuffles only the
    change set, never the dimension.
    """

    count: int
    columns: tuple[str, ...]


def bucket_layout(spark: SparkSession, name: str) -> Buckets | None:
    """The bucket layout of a catalog table, or None."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").collect()
    info = {r["col_name"]: r["data_type"] for r in rows}
    if "Num Buckets" not in info or "Bucket Columns" not in info:
        return None
    columns = tuple(re.findall(r"`((?:[^`]|``)+)`", info["Bucket Columns"]))
    return Buckets(int(info["Num Buckets"]), tuple(c.replace("``", "`") for c in columns))


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the warehouse database if it is missing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}{where}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}").collect()
    return {r["key"]: r["value"] for r in rows}


def set_properties(spark: SparkSession, name: str, props: Mapping[str, str]) -> None:
    if props:
        body = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
        spark.sql(f"ALTER TABLE {quote_name(name)} SET TBLPROPERTIES ({body})")


def forget_count(spark: SparkSession, name: str) -> None:
    """Drop the recorded row count, which a write has made out of date."""
    spark.sql(f"ALTER TABLE {quote_name(name)} UNSET TBLPROPERTIES IF EXISTS ('{ROW_COUNT}')")


def rename(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(f"ALTER TABLE {quote_name(old)} RENAME TO {quote_name(new)}")


def drop_owned(spark: SparkSession, name: str) -> bool:
    """Drop a stage or backup table made by this module; leave any other table alone."""
    if not table_exists(spark, name):
        return False
    if ROLE not in table_properties(spark, name):
        raise RuntimeError(f"refusing to drop {name}: it was not made by the replacement protocol")
    spark.sql(f"DROP TABLE {quote_name(name)}")
    return True


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a warehouse table by its qualified name."""
    return spark.table(name)


def create_table(
    df: DataFrame,
    name: str,
    properties: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
    buckets: Buckets | None = None,
) -> None:
    """Store a query result as a new Parquet table; fails if the name is taken.

    Properties (and the bucket layout, if any) are part of the same CREATE
    statement, so the table never exists without them.
    """
    if buckets is None:
        writer = df.writeTo(name).using(FORMAT).option("compression", CODEC)
        for key, value in (properties or {}).items():
            writer = writer.tableProperty(key, value)
        if partition_by:
            writer = writer.partitionedBy(*[F.col(c) for c in partition_by])
        writer.create()
        return
    view = f"_wharf_ctas_{run_token()}"
    df.repartition(buckets.count, *buckets.columns).createOrReplaceTempView(view)
    try:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in (properties or {}).items())
        parts = f" PARTITIONED BY ({', '.join(quote_name(c) for c in partition_by)})" if partition_by else ""
        cols = ", ".join(quote_name(c) for c in buckets.columns)
        df.sparkSession.sql(
            f"CREATE TABLE {quote_name(name)} USING {FORMAT} OPTIONS ('compression' = '{CODEC}')"
            f"{parts} CLUSTERED BY ({cols}) INTO {buckets.count} BUCKETS"
            + (f" TBLPROPERTIES ({props})" if props else "")
            + f" AS SELECT * FROM {view}"
        )
    finally:
        df.sparkSession.catalog.dropTempView(view)


def load(df: DataFrame, name: str, mode: str, buckets: Buckets | None = None) -> None:
    """Load rows into a warehouse table with an explicit save mode.

    ``errorifexists`` creates the table and fails if it exists; ``append``
    adds rows by column name (creating the table on first use). ``buckets``
    stores a new table hash-bucketed on its key columns, one file per bucket.
    """
    if mode not in ("errorifexists", "append", "overwrite", "ignore"):
        raise ValueError(f"unknown save mode {mode!r}")
    if buckets is not None:
        df = df.repartition(buckets.count, *buckets.columns)
    writer = df.write.format(FORMAT).mode(mode).option("compression", CODEC)
    if buckets is not None:
        writer = writer.bucketBy(buckets.count, *buckets.columns)
    writer.saveAsTable(name)
    forget_count(df.sparkSession, name)


def insert_rows(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> None:
    """Append rows of literal values to an existing table, by column position."""
    target = spark.table(name)
    values = spark.createDataFrame([tuple(r) for r in rows], schema=target.schema)
    with session_conf(spark, "spark.sql.parquet.compression.codec", CODEC):
        values.write.insertInto(name, overwrite=False)
    forget_count(spark, name)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the choice is repeatable (a top-n, not a sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def recover(spark: SparkSession, name: str) -> None:
    """Bring a table back to a clean state after an interrupted replacement.

    A missing table is restored from its backup; a backup left next to a
    published table and any unfinished stage are dropped. Partitions that a
    merge had rewritten in full are put in place again, whatever the stop left
    of them; a merge that was still rewriting leaves the table as it was.
    """
    backup, stage = backup_name(name), stage_name(name)
    if table_exists(spark, backup):
        if table_exists(spark, name):
            drop_owned(spark, backup)
        else:
            rename(spark, backup, name)
            set_properties(spark, name, {ROLE: "published"})
    if table_exists(spark, stage):
        drop_owned(spark, stage)
    merged = merge_name(name)
    if table_exists(spark, merged):
        if table_properties(spark, merged).get(ROLE) == "merged":
            put_partitions(spark, name)
        drop_owned(spark, merged)
    drop_owned(spark, changes_name(name))


def write_stage(
    df: DataFrame, name: str, properties: Mapping[str, str] | None = None, buckets: Buckets | None = None
) -> int:
    """Write all new rows to the stage table and return how many there are.

    The stage takes the buckets and the recorded properties (watermarks, stream
    progress) of the published table, or ``buckets`` for a new one. The row count
    is observed during the write (no second scan) and recorded as a table
    property after the write has finished, which marks the stage as complete.
    """
    spark = df.sparkSession
    stage = stage_name(name)
    kept = {}
    if table_exists(spark, name):
        buckets = buckets or bucket_layout(spark, name)
        recorded = table_properties(spark, name)
        kept = {k: v for k, v in recorded.items() if k.startswith("wharf.") and k not in (ROLE, ROW_COUNT)}
    obs = Observation(f"rows_{run_token()}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("n"))
    create_table(observed, stage, {**kept, ROLE: "stage", **(properties or {})}, buckets=buckets)
    count = int(obs.get["n"])
    set_properties(spark, stage, {ROW_COUNT: str(count), ROLE: "published"})
    return count


def swap_in(spark: SparkSession, name: str) -> None:
    """Publish the stage: move the current table aside, then rename the stage."""
    stage, backup = stage_name(name), backup_name(name)
    if table_exists(spark, name):
        set_properties(spark, name, {ROLE: "backup"})
        rename(spark, name, backup)
    rename(spark, stage, name)


def cleanup(spark: SparkSession, name: str) -> None:
    """Drop the backup once the new table is in place."""
    drop_owned(spark, backup_name(name))


def replace_table(
    spark: SparkSession,
    name: str,
    build: DataFrame | Callable[[DataFrame], DataFrame],
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace ``name`` by new rows, keeping the old table until they are in place.

    ``build`` is either the new rows or a function of the current table; a
    function may read the table it replaces, because the new rows are fully
    written to the stage before the old table is touched. A table partitioned by
    key buckets keeps its place, and its partitions are overwritten from the
    complete new rows (see :func:`merge_by_key`). Reruns after a stop
    at any step end in the same table, provided ``build`` gives the same rows
    when applied again (true for every update in this package).
    """
    recover(spark, name)
    new_rows = build(spark.table(name).drop(BUCKET_COLUMN)) if callable(build) else build
    layout = key_partitioning(spark, name) if table_exists(spark, name) else None
    if layout is not None:
        create_key_partitioned(new_rows, merge_name(name), *layout, {ROLE: "merging", WHOLE: "true"})
        set_properties(spark, merge_name(name), {ROLE: "merged"})
        put_partitions(spark, name)
        drop_owned(spark, merge_name(name))
        set_properties(spark, name, properties or {})
        return spark.table(name).drop(BUCKET_COLUMN)
    write_stage(new_rows, name, properties)
    swap_in(spark, name)
    cleanup(spark, name)
    return spark.table(name)


def publish_new(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    properties: Mapping[str, str] | None = None,
    buckets: Buckets | None = None,
) -> int:
    """Create ``name`` from ``df`` through a stage, so that a table under its final
    name is always complete. Returns the number of rows written."""
    recover(spark, name)
    if table_exists(spark, name):
        raise RuntimeError(f"table {name} already exists")
    count = write_stage(df, name, properties, buckets)
    swap_in(spark, name)
    return count


# Key-bucket partitioning: a table partitioned by a hash bucket of its key, so
# that a small change set rewrites only the partitions its keys fall into.
BUCKET_COLUMN = "_bucket"
BUCKET_KEYS = "wharf.bucket_keys"
BUCKET_COUNT = "wharf.bucket_count"
WHOLE = "wharf.whole_table"  # marks a merge table that replaces every partition


def key_bucket(keys: Sequence[str], count: int):
    """Partition number of a row: a 64-bit hash of its key modulo ``count``."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(count)).cast("int")


def create_key_partitioned(
    df: DataFrame, name: str, keys: Sequence[str], count: int, properties: Mapping[str, str] | None = None
) -> None:
    """Create ``name`` partitioned by ``count`` hash buckets of ``keys``.

    The layout is recorded in table properties, so later merges find it.
    """
    props = {BUCKET_KEYS: ",".join(keys), BUCKET_COUNT: str(count), **(properties or {})}
    # Rebalance by bucket: adaptive execution splits large buckets over several
    # tasks and merges small ones, so output files stay near the advisory size.
    with_bucket = df.withColumn(BUCKET_COLUMN, key_bucket(keys, count)).hint("rebalance", BUCKET_COLUMN)
    create_table(with_bucket, name, props, partition_by=[BUCKET_COLUMN])


def key_partitioning(spark: SparkSession, name: str) -> tuple[list[str], int] | None:
    """Key columns and bucket count of a key-partitioned table, or None."""
    props = table_properties(spark, name)
    if BUCKET_KEYS not in props or BUCKET_COUNT not in props:
        return None
    return props[BUCKET_KEYS].split(","), int(props[BUCKET_COUNT])


def merge_by_key(spark: SparkSession, name: str, rows: DataFrame) -> int:
    """Put ``rows`` (at most one per key) into a key-partitioned table, rewriting
    only the partitions their keys hash to; returns how many partitions were
    rewritten.

    Rows of those partitions whose key is not in ``rows`` are kept as they
    are. The incoming rows are evaluated once, into a table of their own, so a
    source that goes on changing cannot disagree with itself. The touched
    partition numbers (at most the bucket count) are the only data that reach
    the driver; they prune the read of the current table to those partitions.

    The new partitions are written in full to a second table before the old
    ones are overwritten from it. After a stop during the overwrite,
    :func:`recover` (which every merge begins with) repeats it from that table,
    so no kept row is lost even where an old partition is already gone.
    """
    layout = key_partitioning(spark, name)
    if layout is None:
        raise ValueError(f"{name} is not partitioned by key buckets")
    recover(spark, name)
    keys, count = layout
    current = spark.table(name)
    columns = [c for c in current.columns if c != BUCKET_COLUMN]
    types = {f.name: f.dataType for f in current.schema.fields}
    incoming = rows.select(*[F.col(c).cast(types[c]).alias(c) for c in columns]).withColumn(
        BUCKET_COLUMN, key_bucket(keys, count)
    )
    create_table(incoming, changes_name(name), {ROLE: "changes"})
    incoming = spark.table(changes_name(name))
    touched = sorted(r[0] for r in incoming.select(BUCKET_COLUMN).distinct().collect())
    if not touched:
        drop_owned(spark, changes_name(name))
        return 0
    in_touched = current.filter(F.col(BUCKET_COLUMN).isin(touched))
    changed = incoming.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)])
    cond = None
    for i, k in enumerate(keys):
        c = in_touched[k] == changed[f"_key{i}"]
        cond = c if cond is None else cond & c
    kept = in_touched.join(changed, cond, "left_anti")
    rewritten = kept.unionByName(incoming).select(*current.columns).hint("rebalance", BUCKET_COLUMN)
    create_table(rewritten, merge_name(name), {ROLE: "merging"}, partition_by=[BUCKET_COLUMN])
    set_properties(spark, merge_name(name), {ROLE: "merged"})
    put_partitions(spark, name)
    drop_owned(spark, merge_name(name))
    drop_owned(spark, changes_name(name))
    return len(touched)


def put_partitions(spark: SparkSession, name: str) -> None:
    """Overwrite the partitions of ``name`` that its merge table holds, or all if it holds the whole table."""
    mode = "static" if WHOLE in table_properties(spark, merge_name(name)) else "dynamic"
    ready = spark.table(merge_name(name)).select(*spark.table(name).columns).hint("rebalance", BUCKET_COLUMN)
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", mode), session_conf(
        spark, "spark.sql.parquet.compression.codec", CODEC
    ):
        ready.write.insertInto(name, overwrite=True)
    forget_count(spark, name)


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a session setting for the duration of a block, then restore it."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
