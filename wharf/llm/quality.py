"""Quality rules for documents, applied as a cascade that stops at the first rejection."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.corpus import documents, let, text_or_empty

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
MIN_WORDS = 50
# Rows on which the cost and selectivity of rules are measured.
SAMPLE_ROWS = 2000


def word_chars(text: Column) -> Column:
    return F.length(text) - F.regexp_count(text, F.lit(SPACE))


def n_symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOL))


def n_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD))


def n_duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def n_repeated_words(text: Column) -> Column:
    """Words inside a run of three words that occurs at least twice, the first time included.

    Runs are hashed and sorted, so equal ones are neighbours, whatever their number.
    """

    def positions(runs: Column) -> Column:
        def repeated(run: Column, i: Column) -> Column:
            same = [F.coalesce(F.get(runs, i + step)["hash"] == run["hash"], F.lit(False)) for step in (-1, 1)]
            return same[0] | same[1]

        return F.transform(F.filter(runs, repeated), lambda run: run["at"])

    def hashed(words: Column) -> Column:
        def run(word: Column, i: Column) -> Column:
            return F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))

        return F.sort_array(F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), run))

    def covered(at: Column) -> Column:
        return F.size(F.array_union(F.array_union(at, F.transform(at, lambda i: i + 1)), F.transform(at, lambda i: i + 2)))

    return let(let(let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), hashed), positions), covered)


def too_short(text: Column) -> Column:
    return n_words(text) < MIN_WORDS


def repetitive(text: Column) -> Column:
    return 100 * n_repeated_words(text) > 50 * n_words(text)


def symbol_heavy(text: Column) -> Column:
    """More than three symbols for every ten words: markup, tables, garbled text."""
    return 10 * n_symbols(text) > 3 * n_words(text)


def shouting(text: Column) -> Column:
    """Over half of the visible characters are capital letters."""
    return 2 * F.regexp_count(text, F.lit(r"\p{Lu}")) > word_chars(text)


def line_loops(text: Column) -> Column:
    """Over half of the lines repeat earlier ones."""
    return 2 * n_duplicate_lines(text) > F.regexp_count(text, F.lit("\n")) + 1


BASE_RULES = {"too_short": too_short, "repetitive": repetitive}
CONTENT_RULES = {"symbol_heavy": symbol_heavy, "shouting": shouting, "line_loops": line_loops}


def order_rules(df: DataFrame, rules: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second, best first, measured on at most ``sample_rows`` rows.

    The sample is the first rows of the table: Spark opens only as many partitions
    as it needs for them, and only the verdicts leave their tasks. The order
    decides how much work later rules are spared, never which rows are rejected:
    every row is judged by all rules until one rejects it.
    """

    def measure(verdict: Column) -> tuple[float, int]:
        start = time.perf_counter()
        verdicts = df.select(verdict.alias("rejected")).take(sample_rows)
        return time.perf_counter() - start, sum(bool(v.rejected) for v in verdicts)

    reading = F.xxhash64(*(F.col(f"`{name}`") for name in df.columns)) == 0
    idle = min(measure(reading)[0] for _ in range(2))
    found = {name: measure(rule) for name, rule in rules.items()}
    return sorted(rules, key=lambda name: (-found[name][1] / max(found[name][0] - idle, 1e-3), name))


def rejected_by(df: DataFrame, rules: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> Column:
    """The first rule of the cascade that rejects a row, or null; later rules are not computed."""
    verdict = F.lit(None).cast("string")
    for name in reversed(order_rules(df, rules, sample_rows)):
        verdict = F.when(rules[name], name).otherwise(verdict)
    return verdict


def keep_good(df: DataFrame, text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows that no rule rejects, with all their columns.

    Null texts count as empty (too short). Repeated rows are judged alike and all
    stay or all go. An empty table gives no rows.
    """
    text = text_or_empty(text_col)
    rules = {name: rule(text) for name, rule in (BASE_RULES | CONTENT_RULES).items()}
    return df.where(rejected_by(df.select(F.col(f"`{text_col}`")), rules, sample_rows).isNull())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    texts = documents(spark, folder).select("doc_id", text_or_empty("text").alias("text"))
    text = F.col("text")
    content = rejected_by(texts.select("text"), {name: rule(text) for name, rule in CONTENT_RULES.items()})
    counted = texts.select(
        "doc_id",
        n_words(text).cast("long").alias("n_words"),
        word_chars(text).cast("long").alias("word_chars"),
        n_symbols(text).cast("long").alias("n_symbols"),
        n_duplicate_lines(text).cast("long").alias("n_dup_lines"),
        n_repeated_words(text).cast("long").alias("n_repeat_words"),
        content.isNull().alias("content_passed"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("content_passed")).drop("content_passed")
