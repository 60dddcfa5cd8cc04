"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.components import components
from wharf.llm.corpus import documents, free_name, keyed_texts, rows
from wharf.llm.storage import materialize

BITS = 64
SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
# Fingerprints compared at a time, and most that one task takes from a band.
TILE = 1024
BLOCK = 16 * TILE


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text: each bit is the majority's among its shingle hashes.

    Letters A-Z are lower-cased and words are split at ASCII white space. Shingles
    are runs of ``words`` words, repeats included; a shorter text is one shingle,
    and a text without words has fingerprint 0.
    """
    found = text.encode().lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = list(accumulate(map(len, found), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends)]
    hashed = [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends[words - 1 :] or ends[-1:])]
    bits = np.unpackbits(np.array(hashed, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashed)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, id_col: str, text_col: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``print`` (the fingerprint as a signed 64-bit integer) of every row."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(text, words) for _, text in rows([batch])), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    texts = keyed_texts(df, id_col, text_col)
    return texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, print long")


def band(position: int, radius: int) -> Column:
    """The bits of one of ``radius + 1`` bands of the fingerprint."""
    start, end = (BITS * p // (radius + 1) for p in (position, position + 1))
    return F.shiftrightunsigned("print", start).bitwiseAND((1 << (end - start)) - 1)


def near_pairs(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints that differ in at most ``radius`` bits, tile by tile.

    ``prints`` are in order of their bit counts, so tiles whose counts lie
    further apart than the radius are never compared.
    """
    counts = np.bitwise_count(prints)
    for i in range(0, len(prints), TILE):
        top = counts[min(i + TILE, len(prints)) - 1]
        for j in range(i, len(prints), TILE):
            if int(counts[j]) - int(top) > radius:
                break
            differing = np.bitwise_count(prints[i : i + TILE, None] ^ prints[None, j : j + TILE])
            a, b = np.nonzero(differing <= radius)
            yield a + i, b + j


def merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each pair; ``parent`` maps every index to the least of its group."""
    while (apart := parent[a] != parent[b]).any():
        a, b = a[apart], b[apart]
        x, y = parent[a], parent[b]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def link(group: pa.Table, radius: int) -> pa.Table:
    """Link each fingerprint of a group to the first of those it is connected with there."""
    prints = np.asarray(group.column("print").combine_chunks()).view(np.uint64)
    prints = prints[np.argsort(np.bitwise_count(prints), kind="stable")]
    parent = np.arange(len(prints))
    for a, b in near_pairs(prints, radius):
        parent = merge(parent, a, b)
    linked = np.flatnonzero(parent != np.arange(len(prints)))
    return pa.table({"a": prints[linked].view(np.int64), "b": prints[parent[linked]].view(np.int64)})


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges that connect all distinct fingerprints within ``radius`` bits of each other.

    Two such fingerprints agree in at least one of ``radius + 1`` bands, so only
    those that share a band are compared, all with all. A band value with more
    than a block of fingerprints is divided into blocks by bit count and hash,
    and every two blocks whose bit counts can lie within the radius meet in a
    task of their own. Of the pairs found in a task, only as many are returned
    as connect the same fingerprints.
    """
    width = radius + 1
    bands = F.array(*(F.struct(F.lit(i).alias("band"), band(i, radius).alias("value")) for i in range(width)))
    banded = prints.select("print", F.explode(bands).alias("key")).select("print", "key.*")
    sizes = banded.groupBy("band", "value").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    level = F.when(blocks > 1, F.floor(F.bit_count("print") / width)).otherwise(0).cast("int")
    own = level * blocks + F.pmod(F.xxhash64("print"), blocks).cast("int")
    first = F.when(blocks > 1, F.greatest(level - 1, F.lit(0))).otherwise(0)
    last = F.when(blocks > 1, level + 1).otherwise(0)
    dealt = (
        banded.join(sizes, ["band", "value"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(first * blocks, (last + 1) * blocks - 1)))
        .groupBy("band", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    return dealt.applyInArrow(lambda group: link(group.select(["print"]), radius), "a long, b long").distinct()


def duplicate_groups(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    radius: int = RADIUS,
    words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Equal fingerprints are compared once, however many documents share them.
    Returns one row per input row: ``id``, ``print`` (fingerprint as a signed
    integer) and ``component`` (smallest id in the group). Null texts count as
    empty; all texts without words form one group (with any others near
    fingerprint 0). Rows with a null id are grouped, but never name a group
    unless it has no other id. An empty table gives no rows.
    """
    prints = materialize(fingerprints(df, id_col, text_col, words))
    first = prints.groupBy("print").agg(F.min("id").alias("first"))
    roots = components(links(first.select("print"), radius))
    rooted = first.join(roots, F.col("print") == F.col("vertex"), "left")
    rooted = rooted.select("print", "first", F.coalesce("root", "print").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return prints.join(rooted.join(named, "root").select("print", "component"), "print").select("id", "print", "component")


def deduplicate(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """Keep one document of every group of :func:`duplicate_groups`, with all its columns.

    The one with the smallest id stays. Where several rows share that id, one of
    each different text stays. Null and empty texts are one group. An empty table
    gives no rows.
    """
    groups = duplicate_groups(df, id_col, text_col, **options)
    first = F.col("id").eqNullSafe(F.col("component"))
    kept_id = free_name(df, "kept_id")
    kept = materialize(groups.where(first).groupBy(F.col("id").alias(kept_id)).agg(F.count("*").alias("copies")))
    same_id = F.col(f"`{id_col}`").eqNullSafe(F.col(kept_id))
    once = df.join(kept.where("copies = 1").select(kept_id), same_id, "left_semi")
    repeated = kept.where("copies > 1").select(kept_id)
    if repeated.isEmpty():
        return once
    return once.unionByName(df.join(repeated, same_id, "left_semi").dropDuplicates([id_col, text_col]))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return duplicate_groups(documents(spark, folder)).select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
