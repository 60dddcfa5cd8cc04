"""Chat formatting: conversations as one training string with a mask of what to learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.llm.corpus import let

# A turn is TURN role TEXT text; further texts of the same role follow after TEXT alone.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Anything that starts like a control string of this or other common templates
# (<|...|>, <s>, </s>, [INST], [/INST]) is broken up after its first character.
BREAK = "​"
CONTROL = r"(?=\||/?s>|/?INST\])"
BLOCK = 1024  # characters


def escape(text: Column) -> Column:
    """Break up control strings in a text; one that is broken up already gets a further break."""
    return F.regexp_replace(text, rf"([<\[])({BREAK}*){CONTROL}", f"$1{BREAK}$2")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[]){BREAK}({BREAK}*){CONTROL}", "$1$2")


def running_sums(numbers: Column) -> Column:
    """For each place in an array of integers, the sum up to and including it.

    Every step adds what stands 1, 2, 4, ... places before, so the work grows
    with the array's length times its logarithm.
    """
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers) + 1)).cast("int"))

    def add(sums: Column, step: Column) -> Column:
        return F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - F.pow(F.lit(2), step).cast("int")), F.lit(0)))

    return F.aggregate(steps, numbers, add)


def format_conversations(
    df: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """Format each conversation as one string: the id column, ``formatted`` and ``loss``.

    Turns are sorted by turn (null first), then role and text. Adjacent turns of
    one role share a header. ``loss`` lists the stretches to learn from, one for
    each text of ``learned_role``: ``start`` (characters before it) and
    ``length``. Markers are never part of it. Control strings inside roles and
    texts are escaped reversibly.

    Null roles and texts count as empty; repeated rows are turns of their own;
    rows with a null id form one conversation. An empty table gives no rows. A
    conversation is one string, so its turns meet in one row.
    """
    turn = F.struct(
        F.col(f"`{turn_col}`").alias("turn"),
        escape(F.coalesce(F.col(f"`{role_col}`"), F.lit(""))).alias("role"),
        escape(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))).alias("text"),
    )
    grouped = df.select(F.col(f"`{id_col}`").alias("id"), turn.alias("turn")).groupBy("id").agg(F.collect_list("turn").alias("turns"))

    def merged(turns: Column) -> Column:
        """Each turn with what stands before its text: a header only where the role changes."""

        def piece(t: Column, i: Column) -> Column:
            header = F.concat(F.when(i > 0, END).otherwise(""), F.lit(TURN), t["role"], F.lit(TEXT))
            same = F.coalesce(F.get(turns, i - 1)["role"] == t["role"], F.lit(False))
            return F.struct(F.when(same, TEXT).otherwise(header).alias("before"), t["role"].alias("role"), t["text"].alias("text"))

        return F.transform(turns, piece)

    def strings(pieces: Column) -> Column:
        formatted = F.concat(F.array_join(F.transform(pieces, lambda p: F.concat(p["before"], p["text"])), ""), F.lit(END))
        ends = running_sums(F.transform(pieces, lambda p: F.length(p["before"]) + F.length(p["text"])))

        def stretch(p: Column, end: Column) -> Column:
            length = F.length(p["text"])
            return F.when(p["role"] == learned_role, F.struct((end - length).alias("start"), length.alias("length")))

        loss = F.filter(F.zip_with(pieces, ends, stretch), lambda s: s.isNotNull())
        return F.struct(formatted.alias("formatted"), loss.alias("loss"))

    result = let(let(F.sort_array("turns"), merged), strings)
    return grouped.select(F.col("id").alias(id_col), result.alias("result")).select(id_col, "result.*")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string: an array of ``role`` and ``text``."""

    def turns(block: Column) -> Column:
        parts = F.split(F.substring(block, F.lit(1), F.length(block) - len(END)), rf"\Q{TEXT}\E")
        return let(
            parts,
            lambda p: F.transform(
                F.slice(p, F.lit(2), F.size(p) - 1),
                lambda text: F.struct(unescape(p[0]).alias("role"), unescape(text).alias("text")),
            ),
        )

    blocks = F.filter(F.split(formatted, rf"\Q{TURN}\E"), lambda block: block != "")
    return F.flatten(F.transform(blocks, turns))


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before formatting.

    The string is cut into blocks first, so each stretch is found without
    counting characters from the beginning.
    """

    def read(blocks: Column) -> Column:
        def stretch(s: Column) -> Column:
            first = F.floor(s["start"] / BLOCK).cast("int")
            n = F.floor((s["start"] + s["length"]) / BLOCK).cast("int") - first + 1
            return unescape(F.substring(F.array_join(F.slice(blocks, first + 1, n), ""), s["start"] % BLOCK + 1, s["length"]))

        return F.array_join(F.transform(loss, stretch), "")

    return let(F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), read)


def formatting_report(conversations: DataFrame) -> DataFrame:
    """Format all conversations, then describe each from what is read back from its string."""
    done = format_conversations(conversations)
    turns, learned = read_turns(F.col("formatted")), learned_text(F.col("formatted"), F.col("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select("conv_id", "formatted", turns.alias("turns"), learned.alias("learned")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
