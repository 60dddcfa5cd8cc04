"""Grouping records that are the same address typed differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.session import scratch_dir

EDITS = 2
PARTS = EDITS + 1


def address_text(*columns: str) -> Column:
    """The columns as one lower-case text, nulls left out, runs of white space as one blank and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(F.concat_ws(" ", *columns)), r"\s+", " "))


def address_digits(*columns: str) -> Column:
    return F.regexp_replace(F.concat_ws("", *columns), "[^0-9]", "")


# By how much a text may be shorter than the one that looks for it, which of its parts both have, and
# by how much that part is moved there: by no more than the edits on its one side allow.
ASKED = [(less, i, moved) for less in range(EDITS + 1) for i in range(PARTS) for moved in range(-((EDITS - less) // 2), (EDITS + less) // 2 + 1)]
HELD = [(0, i, 0) for i in range(PARTS)]


def keyed(texts: DataFrame, places: list[tuple[int, int, int]], longest_tiny: int) -> DataFrame:
    """``node``, ``letters`` and hashed ``key`` of each part of the texts that ``places`` name.

    Of two texts within ``EDITS`` edits, the shorter one has a part that no edit
    touches. The longer one finds it by the keys of ``ASKED``, the shorter one by
    those of ``HELD``. Texts of up to ``longest_tiny`` characters also have a key
    of their digits alone, for those too short to have parts.
    """
    each = F.array(*(F.struct(*(F.lit(x).alias(name) for x, name in zip(place, ("less", "part", "moved"), strict=True))) for place in [*places, (0, -1, 0)]))
    n, number = F.length("text"), F.col("part")
    size = n - F.col("less")
    start, end = (F.floor(size * i / PARTS).cast("int") for i in (number, number + 1))
    at = start + F.col("moved")
    fits = (size >= PARTS) & (at >= 0) & (at + end - start <= n)
    piece = F.xxhash64("digits", size, number, F.col("text").substr(at + 1, end - start))
    key = F.when(number >= 0, F.when(fits, piece)).when(n <= longest_tiny, F.xxhash64("digits"))
    return texts.select("node", "letters", "digits", "text", F.inline(each)).select("node", "letters", key.alias("key")).where("key is not null")


def letter_parity() -> Column:
    """A bit for each letter, set if the text has an odd number of it; an edit changes two bits at most."""

    def flipped(bits: Column, letter: Column) -> Column:
        return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 64))

    return F.aggregate(F.split("text", ""), F.lit(0).cast("long"), flipped)


def matching_pairs(texts: DataFrame) -> DataFrame:
    """Pairs ``a`` > ``b`` of ``node`` whose ``text`` is at most ``EDITS`` edits apart and whose ``digits`` agree.

    Texts meet by hashes of their keys. The many rows of keys carry no text, which
    only those pairs fetch whose ``letters`` (:func:`letter_parity`) allow a match.
    """

    asking = keyed(texts, ASKED, PARTS + EDITS - 1).withColumnsRenamed({"node": "asking", "letters": "other_letters"})
    met = asking.join(keyed(texts, HELD, PARTS - 1).withColumnRenamed("node", "held"), "key")
    met = met.where("asking <> held").where(F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2 * EDITS)
    met = met.select(F.greatest("asking", "held").alias("a"), F.least("asking", "held").alias("b")).distinct()
    one, other = (texts.select(F.col("node").alias(node), F.struct("digits", "text").alias(f"text_{node}")) for node in ("a", "b"))
    compared = met.join(one, "a").join(other, "b").where("text_a.digits = text_b.digits")
    return compared.where(F.levenshtein("text_a.text", "text_b.text", EDITS) >= 0).select("a", "b")


def representatives(pairs: DataFrame) -> DataFrame:
    """For each ``node`` of ``pairs`` (``a``, ``b``) one that chains of pairs lead to, as ``root``; all nodes of a chain share it.

    Every node joins the first among itself and its neighbours, in an order drawn
    anew for each step, so that long chains shrink as fast as others. The pairs left between different ones are far fewer, and are joined in the same
    way until none is left. Each step is stored, so a lost executor costs one step.
    """
    steps = []
    links = pairs.checkpoint()
    while not links.isEmpty():
        drawn = {end: F.struct(F.xxhash64(F.lit(len(steps)), end).alias("draw"), F.col(end).alias("root")) for end in ("a", "b")}
        nearest = links.union(links.select("b", "a")).groupBy(F.col("a").alias("node")).agg(F.min(F.least(drawn["a"], drawn["b"])).alias("first"))
        nearest = nearest.select("node", "first.root").checkpoint()
        steps.append(nearest)
        for end in ("a", "b"):
            links = links.join(nearest.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    if not steps:
        return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = steps.pop()
    while steps:
        further = roots.select(F.col("node").alias("root"), F.col("root").alias("further"))
        roots = steps.pop().join(further, "root", "left").select("node", F.coalesce("further", "root").alias("root"))
    return roots


def match_groups(records: DataFrame, id_col: str, lines: list[str], city: str) -> DataFrame:
    """Add ``group_id`` and ``group_size`` to address records; nothing is merged or lost.

    Two records match if the digits in their ``lines`` are the same, in order, and
    their texts (:func:`address_text` of lines and city) are at most ``EDITS`` edits
    apart: one character added, removed or replaced each. Chains of matches form a
    group, named by the smallest ``id_col`` in it.

    Records with the same digits and text are compared as one, however many there
    are. Others meet only where a third of their texts agrees in place.
    """
    own = [f"`{c}`" for c in records.columns]
    typed = records.select(*own, address_digits(*lines).alias("_digits"), address_text(*lines, city).alias("_text"))
    scratch_dir(records.sparkSession)
    texts = typed.groupBy(F.col("_digits").alias("digits"), F.col("_text").alias("text"))
    texts = texts.agg(F.min(id_col).alias("first"), F.count("*").alias("n")).withColumns({"node": F.monotonically_increasing_id(), "letters": letter_parity()}).checkpoint()
    rooted = texts.join(representatives(matching_pairs(texts)), "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("group_id"), F.sum("n").alias("group_size"))
    named = rooted.join(groups, "root").select("digits", "text", "group_id", "group_size")
    same = (F.col("_digits") == F.col("digits")) & (F.col("_text") == F.col("text"))
    return typed.join(named, same).select(*own, "group_id", "group_size")
