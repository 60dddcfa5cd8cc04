"""Reading the corpus tables and passing texts through Arrow."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents")


def text_or_empty(name: str) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(f"`{name}`"), F.lit(""))


def keyed_texts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Just the key and the text, under names of our own; other columns cannot clash."""
    return df.select(F.col(f"`{id_col}`").alias("id"), text_or_empty(text_col).alias("text"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``size`` rows, so that few long texts are Python objects at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def portions(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``size`` bytes, so that what is made of one at a time stays small."""
    for batch in batches:
        yield from slices(iter([batch]), max(1, batch.num_rows * size // max(batch.nbytes, 1)))


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, one at a time."""
    for batch in slices(batches, 500):
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def key_share(key: Column, parts: int) -> Column:
    """A fixed part of 0 to ``parts - 1`` for each key, by the CRC-32 of its decimal text."""
    return F.crc32(key.cast("string").cast("binary")) % parts


def in_share(key: object, parts: int) -> int:
    """:func:`key_share` of one Python value."""
    return zlib.crc32(str(key).encode()) % parts


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]
