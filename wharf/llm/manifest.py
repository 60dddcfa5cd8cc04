"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharf.llm.storage import store

FAN = 8
# Siblings of a node, level by level up to the root: digests joined as bytes, those to its left and those to its right.
PROOF = "array<struct<before: binary, after: binary>>"


def text_digest(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the joined parts."""
    return F.sha2(F.concat(*parts), 256)


def joined_digest(*digests: Column) -> Column:
    """Digest of digests, which are hashed as hexadecimal text and kept as bytes."""
    return F.unhex(text_digest(F.lower(F.hex(F.concat(*digests)))))


def leaf_digest(*values: Column) -> Column:
    """Digest of one row: every value as its UTF-8 byte count, ``:`` and itself, null as ``-``."""
    texts = [value.cast("string") for value in values]
    return F.unhex(text_digest(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)))


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``place`` (from 0, in order within the group) and ``size`` (rows of the group).

    Rows are dealt out by ranges of group and order, so a group of any size is
    spread over many tasks. Only one count for each task and group is added up
    in one place.
    """
    task, position = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    kept = store(dealt.withColumn("_at", F.monotonically_increasing_id()))
    runs = kept.groupBy(group, task.alias("_task")).agg(F.count("*").alias("_n"), F.min(position).alias("_first"))
    whole = Window.partitionBy(group)
    before = F.sum("_n").over(whole.orderBy("_task")) - F.col("_n")
    runs = runs.select(group, "_task", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("size"))
    placed = kept.withColumn("_task", task).join(runs, [group, "_task"])
    return placed.withColumn("place", F.col("_shift") + position).drop("_at", "_task", "_shift")


def with_siblings(nodes: DataFrame, fan: int) -> DataFrame:
    """Every node with the digests before and after it in its run of ``fan`` places.

    A node asks for the places of its run one by one, its slot shifted by 0 to
    ``fan - 1``, and meets their digests in an equijoin.
    """
    slot = F.col("place") % fan
    asked = nodes.withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(fan - 1))))
    asked = asked.select("group", "place", "size", (F.col("place") - slot + (slot + F.col("shift")) % fan).alias("other"))
    held = nodes.select("group", F.col("place").alias("other"), "digest")
    run = F.sort_array(F.collect_list(F.struct("other", "digest")))
    runs = asked.join(held, ["group", "other"]).groupBy("group", "place", "size").agg(run.alias("run"))

    def joined(wanted: Callable[[Column], Column]) -> Column:
        chosen = F.filter("run", lambda node: wanted(node["other"]))
        return F.unhex(F.array_join(F.transform(chosen, lambda node: F.hex(node["digest"])), ""))

    place = F.col("place")
    return runs.select(
        "group", "place", "size",
        joined(lambda other: other == place).alias("digest"),
        joined(lambda other: other < place).alias("before"),
        joined(lambda other: other > place).alias("after"),
    )


def climb(nodes: DataFrame, fan: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Hash the nodes of every group upwards until one is left.

    ``nodes`` have ``group`` (not null), ``place``, ``size`` (nodes of the group) and
    ``digest``. Returns the levels, whose nodes know their siblings, and for each
    level the nodes that are the last of their group, those above it included.
    """
    levels, tops = [], []
    while True:
        tops.append(nodes.where("size = 1").select("group", "place", "digest"))
        many = nodes.where("size > 1")
        if many.isEmpty():
            return levels, tops
        levels.append(store(with_siblings(many, fan)))
        nodes = levels[-1].where(F.col("place") % fan == 0).select(
            "group",
            F.floor(F.col("place") / fan).alias("place"),
            F.ceil(F.col("size") / fan).alias("size"),
            joined_digest(F.col("before"), F.col("digest"), F.col("after")).alias("digest"),
        )


def descend(levels: list[DataFrame], tops: list[DataFrame], fan: int) -> DataFrame:
    """Extend the proofs of the ``tops`` down to the lowest level.

    A node's proof is its siblings followed by its parent's proof. A parent
    meets ``fan`` nodes at most, and levels shrink by ``fan``.
    """
    above = tops[-1]
    for level, top in zip(reversed(levels), reversed(tops[:-1]), strict=True):
        own = [c for c in level.columns if c not in ("size", "digest", "before", "after")]
        parents = above.select("group", F.col("place").alias("_parent"), "subroot", "root", F.col("proof").alias("_rest"))
        below = level.withColumn("_parent", F.floor(F.col("place") / fan)).join(parents, ["group", "_parent"])
        proof = F.concat(F.array(F.struct("before", "after")), "_rest").alias("proof")
        above = below.select(*own, "subroot", "root", proof).unionByName(top)
    return above


def manifest(df: DataFrame, leaf: str, group_col: str, order: Sequence[str], fan: int = FAN) -> DataFrame:
    """Prove every row of ``df`` against one digest of the whole dataset.

    ``leaf`` names a column of row digests (:func:`leaf_digest`). Per group, the
    leaves stand in ascending order of the columns ``order``; every ``fan``
    consecutive nodes (the last run may be shorter) are hashed to one of the next
    level until one is left, the subroot. The subroots, in order of the group's
    text with null first, give the root in the same way.

    Returns the rows of ``df`` with ``subroot``, ``root`` (digests as bytes) and
    ``proof`` (the row's siblings on every level up to the root). A proof grows
    with the logarithm of the rows. Null groups are a group of their own. Rows
    with nulls in ``order`` come first, rows equal in it stand in order of
    their digests, and repeated rows each keep a leaf. An empty table gives no
    rows. Columns of ``df`` may have any names but those added here.
    """
    names = {name: f"c{i}" for i, name in enumerate(df.columns)}
    # A name for each group that is never null and keeps the order of the groups.
    group = F.coalesce(F.concat(F.lit("="), F.col(names[group_col]).cast("string")), F.lit(""))
    rows = df.toDF(*names.values()).withColumn("group", group)
    places = store(numbered(rows, "group", [names[c] for c in (*order, leaf)]))
    levels, tops = climb(places.withColumn("digest", F.col(names[leaf])), fan)

    subroots = reduce(DataFrame.union, tops).select(F.lit("").alias("group"), F.col("group").alias("member"), "digest")
    subroots = store(numbered(subroots, "group", ["member"]))
    upper_levels, upper_tops = climb(subroots, fan)
    root, none = F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof")
    roots = [top.select("group", "place", F.lit(None).cast("binary").alias("subroot"), root, none) for top in upper_tops]
    upper = descend(upper_levels, roots, fan).join(subroots.select("place", "member", "digest"), "place")
    upper = store(upper.select(F.col("member").alias("group"), F.col("digest").alias("subroot"), "root", "proof"))

    own = places.drop("size")
    starts = [top.select("group", "place").join(upper, "group") for top in tops]
    starts[0] = starts[0].join(own, ["group", "place"])
    levels[:1] = [level.join(own, ["group", "place"]) for level in levels[:1]]
    return descend(levels, starts, fan).select(*(F.col(c).alias(name) for name, c in names.items()), "subroot", "root", "proof")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a row's digest and its siblings lead to; any change to the row leads elsewhere."""
    return F.aggregate(proof, leaf, lambda digest, level: joined_digest(level["before"], digest, level["after"]))


def proof_digest(proof: Column) -> Column:
    """One digest, as hexadecimal text, of all siblings in a proof, from the leaf's up, left to right."""
    siblings = F.transform(proof, lambda level: F.lower(F.hex(F.concat(level["before"], level["after"]))))
    return text_digest(F.array_join(siblings, ""))


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))
