"""Hard negatives: vectors of another label that are nearly as close to an anchor as its own kind."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharf.llm.cover_tree import CoverTree
from wharf.llm.storage import store

POSITIVES = 5
NEGATIVES = 3
# Bounds of a negative's score in percent of the positive's.
LEAST, MOST = 50, 95
SCALE = 256
NO_LIMIT = 2**63 - 1
# Rows of one tree, and anchors that search it in one task.
BLOCK = 4096
ANCHORS = 4096


def usable_vectors(df: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector`` in whole steps of 1/``scale``, one row per id."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x.cast("double")))
    steps = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    row = F.struct(F.col(label_col).alias("label"), steps.alias("vector"))
    usable = df.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    return usable.groupBy(F.col(id_col).alias("id")).agg(F.min(row).alias("row")).select("id", "row.*")


def matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    sizes = np.asarray(vectors.value_lengths()).astype(int)
    out = np.zeros((len(vectors), max(width, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.asarray(vectors.flatten())
    return out


def build_tree(rows: pa.Table) -> pa.Table:
    """One row that holds a block's cover tree with the ids and labels of its vectors."""
    rows = rows.sort_by("id")
    tree = CoverTree(matrix(rows.column("vector")), np.arange(rows.num_rows))
    kept = pickle.dumps((tree, rows.column("id").to_pylist(), np.array(rows.column("label").to_pylist())))
    return pa.table({"block": rows.column("block")[:1], "tree": pa.array([kept], pa.binary())})


Find = Callable[[tuple, dict, np.ndarray], Iterator[tuple]]


def search(trees: DataFrame, blocks: int, anchors: DataFrame, find: Find, schema: str) -> DataFrame:
    """Apply ``find`` to every anchor and tree, a bounded group of anchors and one tree to a task."""
    parts = anchors.count() // ANCHORS + 1

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if left.num_rows and right.num_rows:
            held = pickle.loads(left.column("tree")[0].as_py())
            vectors = matrix(right.column("vector"), held[0].vectors.shape[1])
            if vectors.shape[1] > held[0].vectors.shape[1]:
                vectors = vectors[:, : held[0].vectors.shape[1]]  # the rest meets zeros
            for anchor, vector in zip(right.drop_columns(["vector"]).to_pylist(), vectors, strict=True):
                found += find(held, anchor, vector)
        columns = list(zip(*found, strict=True)) or [[]] * len(kinds)
        return pa.table({name: pa.array(x, kind) for (name, kind), x in zip(kinds, columns, strict=True)})

    empty = trees.sparkSession.createDataFrame([], schema)
    kinds = [(f.name, f.type) for f in empty.toArrow().schema]
    trees = trees.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    anchors = anchors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    anchors = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return trees.groupBy("block", "part").cogroup(anchors.groupBy("block", "part")).applyInArrow(meet, schema)


def hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    scale: int = SCALE,
) -> DataFrame:
    """The best hard negatives for every anchor and each of its closest positives.

    Components are rounded down to steps of 1/``scale``, and a score is the inner
    product of two vectors in these steps. Higher scores come first, then smaller
    ids. An anchor's positives are its first ``POSITIVES`` other rows of the same
    label. A positive's negatives are the first ``NEGATIVES`` rows of other labels
    whose scores lie between ``LEAST`` and ``MOST`` percent of its own.

    ``is_anchor`` is a condition on ``id``. Vectors are dealt out in blocks, each
    with a cover tree that is stored once; every anchor searches every tree.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null id, label or
    vector, or with a null or non-finite component, take no part. Of rows that
    share an id, the one with the smallest label and vector does. Shorter vectors
    count as ending in zeros. Anchors without positives or negatives, and empty
    tables, give no rows. Other columns are left out.
    """
    vectors = store(usable_vectors(df, f"`{id_col}`", f"`{label_col}`", f"`{vector_col}`", scale))
    kind = vectors.schema["id"].dataType.simpleString()
    blocks = vectors.count() // BLOCK + 1
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    trees = store(dealt.groupBy("block").applyInArrow(build_tree, "block int, tree binary"))
    anchors = vectors.where(is_anchor)

    def positives(held: tuple, anchor: dict, vector: np.ndarray) -> Iterator[tuple]:
        tree, ids, labels = held
        alike = labels == anchor["label"]
        (found,) = tree.best(vector, alike, [-NO_LIMIT], [NO_LIMIT], POSITIVES + 1)
        for score, row in found:
            if ids[row] != anchor["id"]:
                yield anchor["id"], ids[row], score

    def negatives(held: tuple, anchor: dict, vector: np.ndarray) -> Iterator[tuple]:
        tree, ids, labels = held
        scores = [p["positive_score"] for p in anchor["positives"]]
        low, high = [-(-LEAST * s // 100) for s in scores], [MOST * s // 100 for s in scores]
        for positive, found in zip(anchor["positives"], tree.best(vector, labels != anchor["label"], low, high, NEGATIVES), strict=True):
            for score, row in found:
                yield anchor["id"], positive["positive_id"], ids[row], positive["positive_score"], score

    near = search(trees, blocks, anchors, positives, f"anchor_id {kind}, positive_id {kind}, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= POSITIVES)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    paired = store(anchors.join(near, F.col("id") == F.col("anchor_id")).drop("anchor_id"))
    far = search(trees, blocks, paired, negatives, f"anchor_id {kind}, positive_id {kind}, negative_id {kind}, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEGATIVES)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
