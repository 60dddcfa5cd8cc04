"""Document fingerprints: a hash tree over sections and paragraphs."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.llm.corpus import let

# Phrases that a paragraph's marks stand for: at least 16 characters, up to a word
# that ends in a vowel or a punctuation mark, or 64 characters where there is none.
# Their ends depend on the text, so an inserted word changes a few marks, not all after it.
PHRASE = r"(?s).{16,63}?[aeiou.,;:!?] +|.{1,64}"


def tree(text: Column) -> Column:
    """The hash tree of a text as a struct; null counts as the empty text.

    ``root`` is the SHA-256 of the sections' digests. Each of ``sections``
    (parted by blank lines) has the ``digest`` of its paragraphs' digests and
    ``paragraphs`` (lines), each with the ``digest`` of its text and ``marks``,
    one 32-bit hash per phrase. Equal texts have equal roots, different texts
    different ones.
    """

    def paragraph(line: Column) -> Column:
        marks = F.transform(F.regexp_extract_all(line, F.lit(PHRASE), F.lit(0)), lambda phrase: F.hash(phrase))
        return F.struct(F.unhex(F.sha2(line, 256)).alias("digest"), marks.alias("marks"))

    def parent(children: Column, name: str, digest: str) -> Column:
        joined = F.array_join(F.transform(children, lambda child: F.hex(child["digest"])), ",")
        return F.struct(F.unhex(F.sha2(joined, 256)).alias(digest), children.alias(name))

    def section(part: Column) -> Column:
        return let(F.transform(F.split(part, "\n"), paragraph), lambda p: parent(p, "paragraphs", "digest"))

    sections = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), section)
    return let(sections, lambda s: parent(s, "sections", "root"))


def fingerprint(tree: Column) -> Column:
    """The tree as a string (JSON), equal for equal texts and only for them."""
    return F.to_json(tree)


def marks(tree: Column) -> Column:
    """All marks of a tree."""
    return F.flatten(F.transform(tree["sections"], lambda s: F.flatten(s["paragraphs"]["marks"])))


def likeness(a: Column, b: Column) -> Column:
    """How much two trees have in common, from 0 to 1.

    Trees with equal roots are 1 alike; otherwise twice the number of marks in
    both over the number in each, marks that repeat counted once. Without any
    marks (one text is empty) it is 0.
    """

    def share(pair: Column) -> Column:
        both = F.size(F.array_intersect(pair["a"], pair["b"]))
        return F.coalesce(F.try_divide(2.0 * both, F.size(pair["a"]) + F.size(pair["b"])), F.lit(0.0))

    distinct = F.struct(F.array_distinct(marks(a)).alias("a"), F.array_distinct(marks(b)).alias("b"))
    return F.when(a["root"] == b["root"], 1.0).otherwise(let(distinct, share))


def moves(old: list[bytes], new: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Positions in ``old`` and ``new`` of equal digests: those that keep their order, and those that moved.

    Each copy is matched once. As many as possible keep their order.
    """
    places = defaultdict(deque)
    for i, digest in enumerate(old):
        places[digest].append(i)
    both = [(places[digest].popleft(), j) for j, digest in enumerate(new) if places[digest]]
    ends: list[int] = []  # of the best ascending runs of each length
    lengths = []
    for i, _ in both:
        lengths.append(at := bisect_left(ends, i))
        ends[at : at + 1] = [i]
    kept, wanted = [], len(ends) - 1
    for pair, length in zip(reversed(both), reversed(lengths), strict=True):
        if length == wanted and (not kept or pair[0] < kept[-1][0]):
            kept.append(pair)
            wanted -= 1
    return kept[::-1], sorted(set(both) - set(kept))


def compare_sections(old: list, new: list) -> list[tuple]:
    """The edits between two lists of sections (digest and paragraphs' digests): see :func:`edits`."""
    old, new = ([(bytes(digest), [bytes(p) for p in paragraphs]) for digest, paragraphs in side] for side in (old, new))
    kept, moved = moves([digest for digest, _ in old], [digest for digest, _ in new])
    found = [(i, j, [], []) for i, j in moved]
    gone, come = {i for i, _ in kept + moved}, {j for _, j in kept + moved}
    start = (-1, -1)
    for end in [*kept, (len(old), len(new))]:
        left = [i for i in range(start[0] + 1, end[0]) if i not in gone]
        right = [j for j in range(start[1] + 1, end[1]) if j not in come]
        for i, j in zip_longest(left, right):
            before, after = old[i][1] if i is not None else [], new[j][1] if j is not None else []
            same, _ = moves(before, after)
            found.append((i, j, sorted(set(range(len(before))) - {a for a, _ in same}), sorted(set(range(len(after))) - {b for _, b in same})))
        start = end
    return sorted(found, key=lambda edit: (edit[1] is None, edit[1] or 0, edit[0] or 0))


def edits(old: Column, new: Column) -> Column:
    """Where two trees differ: sections that were changed, added, repeated, moved or deleted.

    Each edit has the position (from 0) of its section in the old text,
    ``old_section``, and in the new one, ``section``; one of them is null where
    the section was added or deleted. ``old_paragraphs`` and ``paragraphs`` are
    the positions within them of lines that differ or moved; a section that moved
    as a whole has none. Deleted sections come last.
    """

    def digests(tree: Column) -> Column:
        return F.transform(tree["sections"], lambda s: F.struct(s["digest"], s["paragraphs"]["digest"]))

    compare = F.udf(compare_sections, "array<struct<old_section: int, section: int, old_paragraphs: array<int>, paragraphs: array<int>>>")
    return F.when(old["root"] == new["root"], F.array()).otherwise(compare(digests(old), digests(new)))


def edit_report(pairs: DataFrame) -> DataFrame:
    """Compare documents with their edited texts and with other documents by fingerprint alone.

    ``pairs`` has ``doc_id``, ``text``, ``edited`` (text) and the ``tree`` of the
    text and of the other document (``next_tree``).
    """
    trees = pairs.select("*", tree(F.col("edited")).alias("edited_tree"))
    return trees.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("tree")).alias("fingerprint"),
        fingerprint(F.col("edited_tree")).alias("edited_fingerprint"),
        likeness(F.col("tree"), F.col("edited_tree")).alias("near_edited"),
        likeness(F.col("tree"), F.col("next_tree")).alias("near_next"),
    )
