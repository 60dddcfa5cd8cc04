"""Corpora stored as token ids in Parquet, for selective reads of tokens and metadata."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.llm.corpus import documents, keyed_texts, portions
from wharf.llm.encoding import encoder, tokenizer_file
from wharf.session import run_token, scratch_dir

END_ID = 2
# Row groups small enough for a reader to skip to a range of documents, pages
# small enough for the column and offset indexes to save most of a group.
LAYOUT = {
    "parquet.block.size": 32 * 1024 * 1024,
    "parquet.page.size": 64 * 1024,
    "parquet.page.row.count.limit": 1000,
    "parquet.writer.version": "PARQUET_2_0",
    "compression": "zstd",
}
BYTES_A_BATCH = 4_000_000  # of text that is encoded at once


def write_tokens(
    df: DataFrame,
    path: str,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_ID,
    delta: bool = False,
) -> None:
    """Write every document's token ids to ``path`` in ascending order of its id.

    One row per document: the id column, ``n_tokens`` and ``tokens`` (a list of
    32-bit integers that ends with ``end_id``). The token column is
    dictionary-encoded, or delta-encoded with ``delta``. Files follow each
    other in the order of their part numbers, rows in the order of ids within a
    file, so row groups and pages cover narrow id ranges and a filter on the id
    skips the others through their statistics. The texts are dealt out by id
    ranges before they are encoded, each range being one task's.

    Null and empty texts hold the end id alone. Rows with a null id come first;
    rows that share an id are ordered by text. An empty table gives files
    without rows. Other columns are left out.
    """

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, BYTES_A_BATCH):
            ids, bounds = encoder(tokenizer).encode_all(batch.column("text"))
            ends = (bounds + np.arange(len(bounds))).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.insert(ids, bounds[1:], end_id).view("<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(ends).astype(np.int64)), tokens], names)

    names = ["id", "n_tokens", "tokens"]
    texts = keyed_texts(df, id_col, text_col)
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_tokens long, tokens array<int>"
    (
        texts.repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInArrow(encode_rows, schema)
        .withColumnRenamed("id", id_col)
        .write.options(**LAYOUT, **{"parquet.enable.dictionary": str(not delta).lower()})
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The rows of :func:`write_tokens`; columns and id ranges not asked for are not read."""
    return spark.read.parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: the id column, ``n_tokens``, ``start`` (ids of all
    documents before it) and ``ids_crc32`` (of its ids as little-endian 32-bit integers).

    Tokens are reduced to checksums where they are read. Starts are running sums
    within a file on top of the sum of the files before it; those sums, one row
    per file, come from a read of the token counts alone.
    """
    place = [F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")]
    stored = read_tokens(spark, path)
    id_col = stored.columns[0]
    part = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    before = F.sum("n").over(Window.orderBy(part, "file")) - F.col("n")
    files = stored.select("n_tokens", *place).groupBy("file").agg(F.sum("n_tokens").alias("n"))
    files = files.select("file", before.alias("before"))
    schema = f"id {stored.schema[id_col].dataType.simpleString()}, n_tokens long, file string, row long, ids_crc32 long"
    summed = stored.select(F.col(f"`{id_col}`").alias("id"), "n_tokens", "tokens", *place).mapInArrow(checksums, schema)
    within = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("row")) - F.col("n_tokens")
    return (
        summed.withColumn("within", within)
        .join(files, "file")
        .select(F.col("id").alias(id_col), (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
    )


def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each list of ids by the CRC-32 of its little-endian bytes."""
    for batch in batches:
        tokens = batch.column("tokens")
        ids = np.asarray(tokens.values).astype("<u4", copy=False)
        ends = np.asarray(tokens.offsets)
        sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
        yield batch.drop_columns(["tokens"]).append_column("ids_crc32", pa.array(sums, pa.int64()))


def stored_token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Store all documents as token files, then describe each from what is read back."""
    path = f"{scratch_dir(spark)}/tokens-{run_token()}"
    write_tokens(documents(spark, folder), path, tokenizer_file("word_bpe_49k.json"))
    return read_summaries(spark, path)
