"""Packing documents into training sequences whose lengths are powers of two."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.corpus import documents, keyed_texts, portions
from wharf.llm.encoding import Encoder, encoder, tokenizer_file

LONGEST = 1024
END_ID = 0
ID_BYTES = 4
BYTES_A_BATCH = 4_000_000  # of text that is encoded at once


def binary_lengths(n: int, longest: int) -> list[int]:
    """The fewest powers of two, at most ``longest``, that add up to ``n``; largest first."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def cut(texts: pa.RecordBatch, encoder: Encoder, longest: int, end_id: int) -> pa.RecordBatch:
    """The pieces of many texts, which are encoded together: one row for each, as in :func:`pack`."""
    ids, bounds = encoder.encode_all(texts.column("text"))
    totals = np.diff(bounds) + 1
    lengths = [binary_lengths(n, longest) for n in totals.tolist()]
    rows = np.repeat(np.arange(len(lengths)), list(map(len, lengths)))
    # Pieces follow each other without gaps, so all of them share one buffer.
    ends = np.cumsum([0, *chain.from_iterable(lengths)])
    buffers = [None, pa.py_buffer((ends * ID_BYTES).astype(np.int32)), pa.py_buffer(np.insert(ids, bounds[1:], end_id))]
    starts = ends[:-1] - (np.cumsum(totals) - totals)[rows]
    return pa.RecordBatch.from_pydict({
        "id": texts.column("id").take(pa.array(rows)),
        "start": starts,
        "length": np.diff(ends),
        "ids": pa.Array.from_buffers(pa.binary(), len(rows), buffers),
        "doc_tokens": totals[rows],
    })


def pack(
    df: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    longest: int = LONGEST,
    end_id: int = END_ID,
) -> DataFrame:
    """Cut every document's tokens into sequences of power-of-two lengths.

    A document's ids, followed by ``end_id``, are decomposed by the binary
    digits of their number: as many pieces of ``longest`` (a power of two) as
    fit, then one for every set bit of the rest. Each piece is a sequence of
    its own, so no sequence crosses documents and none is padded. Batches are
    made of equal lengths (:func:`write_buckets`). Every document is cut where
    it is read; nothing is shuffled.

    Returns one row per sequence: the id column, ``start`` (the document's ids
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens`` (with the end id) and ``sequence_id`` (unique). Null and
    empty texts give one sequence that holds the end id alone. Repeated rows
    are packed as often as they occur, rows with a null id as well; an empty
    table gives no rows. Other columns are left out.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")

    def cut_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, BYTES_A_BATCH):
            yield cut(batch, encoder(tokenizer), longest, end_id)

    texts = keyed_texts(df, id_col, text_col)
    schema = f"id {texts.schema['id'].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long"
    return (
        texts.mapInArrow(cut_all, schema)
        .withColumnRenamed("id", id_col)
        .withColumn("sequence_id", F.monotonically_increasing_id())
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences into one folder per length, from which training draws its batches."""
    sequences.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The sequences of all documents, with a checksum in place of their ids."""
    packed = pack(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )
