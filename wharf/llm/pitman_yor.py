"""Language-model scores from a hierarchical Pitman-Yor model over all texts of a corpus."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.corpus import documents, key_share, keyed_texts, rows, text_or_empty
from wharf.llm.storage import store

DISCOUNT, STRENGTH = 0.75, 10.0
BURN_IN, SAMPLES = 1, 2
# Words and pairs with at least this share of all tokens are looked up where the data lie: 100,000 at most.
FREQUENT = 1e-5
HELD = 1_000_000  # counts that a task holds before it passes them on
END = b""  # the end of a text, a word without letters; it also stands before the first word


def tokens(text: str) -> list[bytes]:
    """Words split at ASCII white space, with A-Z lower-cased, and the end."""
    return [*text.encode().lower().split(), END]


def word_key(word: bytes) -> int:
    """A word's 64-bit hash as a signed integer."""
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def in_context(text: str) -> Iterator[tuple[int, int]]:
    """The keys of each word's context, which is the word before it, and of the word."""
    keys = [word_key(word) for word in tokens(text)]
    return zip([keys[-1], *keys[:-1]], keys, strict=True)


def pair_counts(texts: DataFrame) -> DataFrame:
    """Every distinct pair of ``context`` and ``word`` in the texts and its number ``n``.

    Texts that are not to ``learn`` from add their pairs, but count none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def batch() -> pa.RecordBatch:
            contexts, words = zip(*found, strict=True) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (contexts, words, list(found.values()))], ["context", "word", "n"])

        for text, learn in rows(batches):
            found.update(in_context(text) if learn else dict.fromkeys(in_context(text), 0))
            if len(found) > HELD:
                yield batch()
                found.clear()
        yield batch()

    counted = texts.select("text", "learn").mapInArrow(count, "context long, word long, n long")
    return counted.groupBy("context", "word").agg(F.sum("n").alias("n"))


def seat(customers: np.ndarray, new: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Draw the number of tables at which each dish's customers sit (Chinese restaurant process).

    ``new`` is the weight of opening a table for the dish. Customers come in
    blocks of up to an eighth of those seated, who see the same tables.
    """
    seated = np.minimum(customers, 1)
    tables = seated.copy()
    left = np.flatnonzero(customers > 1)
    while len(left):
        s, t = seated[left], tables[left]
        block = np.minimum(customers[left] - s, np.maximum(s // 8, 1))
        tables[left] += random.binomial(block, new[left] / (new[left] + s - DISCOUNT * t))
        seated[left] += block
        left = left[seated[left] < customers[left]]
    return tables


def seat_all(df: DataFrame, customers: str, new: Column, turn: int) -> DataFrame:
    """``df`` with the ``tables`` at which each row's customers sit, given the weight of a new one."""
    df = df.drop("tables").withColumn("new", new)
    fields = ", ".join(f"{name} {kind}" for name, kind in df.drop("new").dtypes)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, weights = np.array(batch.column(customers)), np.array(batch.column("new"))
            tables = seat(n, weights, np.random.default_rng([turn, int(n.sum())]))
            kept = batch.drop_columns(["new"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(tables, pa.int64())], [*kept.schema.names, "tables"])

    return df.mapInArrow(apply, f"{fields}, tables long")


def look_up(pairs: DataFrame, totals: DataFrame, key: str, least: float) -> DataFrame:
    """Join pairs to the totals of their context or word.

    Totals of at least ``least`` customers go to every task, so no task gathers
    the many pairs of a frequent word.
    """
    frequent = F.broadcast(totals.where(F.col(f"{key}_n") >= least))
    rare = pairs.join(frequent.select(key), key, "left_anti").join(totals.where(F.col(f"{key}_n") < least), key)
    return pairs.join(frequent, key).unionByName(rare)


def priced_pairs(pairs: DataFrame) -> tuple[DataFrame, int]:
    """Log10 probabilities of every pair's word, and the number of tokens learnt from.

    ``base`` is by add-one counts of words, ``score`` by the model; ``seen`` is 1 for words learnt.

    Each context has a restaurant, whose tables are the customers of the parent
    that all share. The parent's own tables draw words evenly, words never seen
    counting as one. A pair seen once always has one table, so only the others
    are seated anew in each sweep, given the totals of the last one.
    """
    single = F.count_if(F.col("n") == 1)
    contexts, words = (store(pairs.groupBy(key).agg(F.sum("n").alias(f"{key}_n"), single.alias(f"{key}_single"))) for key in ("context", "word"))
    n_train, n_words = (x or 0 for x in words.agg(F.sum("word_n"), F.count_if(F.col("word_n") > 0)).first())
    least = max(1.0, FREQUENT * n_train)
    seated = pairs.where("n > 1").withColumns({"tables": F.lit(1).cast("long"), "sampled": F.lit(0).cast("long")})
    parent_tables = n_words

    def tables_of(key: str, totals: DataFrame) -> DataFrame:
        several = seated.groupBy(key).agg(F.sum("tables").alias("several"))
        return totals.join(several, key, "left").withColumn(f"{key}_tables", F.col(f"{key}_single") + F.coalesce("several", F.lit(0))).drop("several")

    for turn in range(BURN_IN + SAMPLES):
        even = (STRENGTH + DISCOUNT * parent_tables) / (n_words + 1)
        words = store(seat_all(tables_of("word", words), "word_tables", F.lit(even), turn))
        guests, parent_tables = (x or 0 for x in words.agg(F.sum("word_tables"), F.sum("tables")).first())
        even = (STRENGTH + DISCOUNT * parent_tables) / (n_words + 1)
        words = words.withColumn(f"chance{turn}", (F.col("word_tables") - DISCOUNT * F.col("tables") + even) / (STRENGTH + guests)).drop("tables", "word_tables")
        contexts = store(tables_of("context", contexts).withColumn(f"new{turn}", STRENGTH + DISCOUNT * F.col("context_tables")).drop("context_tables"))
        if turn >= BURN_IN:
            seated = seated.withColumn("sampled", F.col("sampled") + F.col("tables"))
        if turn < BURN_IN + SAMPLES - 1:
            known = look_up(look_up(seated, contexts.select("context", "context_n", f"new{turn}"), "context", least), words.select("word", "word_n", f"chance{turn}"), "word", least)
            new = F.col(f"new{turn}") * F.col(f"chance{turn}")
            seated = store(seat_all(known.select("context", "word", "n", "sampled", new.alias("weight")), "n", F.col("weight"), turn).drop("weight"))

    turns = range(BURN_IN, BURN_IN + SAMPLES)
    once = pairs.where("n <= 1").withColumn("sampled", SAMPLES * F.col("n"))
    known = look_up(once.unionByName(seated.drop("tables")), contexts.select("context", "context_n", *(f"new{i}" for i in turns)), "context", least)
    known = look_up(known, words.select("word", "word_n", *(f"chance{i}" for i in turns)), "word", least)
    new = sum((F.col(f"new{i}") * F.col(f"chance{i}") for i in turns), F.lit(0.0))
    chance = (F.col("n") + (new - DISCOUNT * F.col("sampled")) / SAMPLES) / (STRENGTH + F.col("context_n"))
    base = F.log10((F.col("word_n") + 1) / (n_train + n_words + 1))
    return known.select("context", "word", "n", (F.col("word_n") > 0).cast("long").alias("seen"), base.alias("base"), F.log10(chance).alias("score")), n_train


def score(df: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model learnt from all rows where ``learn`` holds.

    Every word has a restaurant whose customers are the words that follow it; all
    share one parent. Pairs of words are counted over the cluster and seated by
    Gibbs sampling where they lie, and the predictive probabilities of several
    sweeps are averaged. A text's score adds the log10 probabilities of its words
    and its end. Frequent pairs (a bounded number) are added where the text is
    read; the others meet their probabilities in a join.

    Returns one row per input row: the id column, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (add-one
    unigrams) and ``score``. Null and empty texts are an end alone; a null
    ``learn`` is false. With nothing to learn from, all words are equally likely.
    An empty table gives no rows.
    """
    texts = df.select(text_or_empty(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    prices, n_train = priced_pairs(store(pair_counts(texts)))
    top = prices.where(F.col("n") >= max(1.0, FREQUENT * n_train)).drop("n")
    found = {(context, word): price for context, word, *price in top.toLocalIterator()}
    frequent = df.sparkSession.sparkContext.broadcast(found)
    names = ["row", "context", "word", "n", "id", "n_tokens", "n_known", "base_sum", "score_sum"]

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per rare pair of a text; the first also carries the sums over its frequent pairs."""
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                yield found_in(batch.slice(start, 200))

    def found_in(batch: pa.RecordBatch) -> pa.RecordBatch:
        price = frequent.value
        columns: list[list] = [[] for _ in names]
        for row, key, text in rows([batch]):
            counts = Counter(in_context(text))
            rare = [(*pair, n) for pair, n in counts.items() if pair not in price]
            common = [(n, *price[pair]) for pair, n in counts.items() if pair in price]
            sums = (key, counts.total(), *(sum(c[0] * c[i] for c in common) for i in (1, 2, 3)))
            rare = rare or [(None, None, 0)]
            others = [None] * (len(rare) - 1)
            for column, values in zip(columns, ([row] * len(rare), *zip(*rare, strict=True), *([x, *others] for x in sums)), strict=True):
                column += values
        kinds = [*[pa.int64()] * 4, batch.schema.field("id").type, pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    texts = keyed_texts(df, id_col, text_col).select(F.monotonically_increasing_id().alias("row"), "id", "text")
    schema = (
        f"row long, context long, word long, n long, id {texts.schema['id'].dataType.simpleString()}, "
        "n_tokens long, n_known long, base_sum double, score_sum double"
    )
    # Texts without rare pairs have a row without a pair; a row number in its place spreads these.
    pairs = texts.mapInArrow(occurrences, schema).withColumn("context", F.coalesce("context", "row"))
    priced = pairs.join(prices.drop("n"), ["context", "word"], "left")

    def total(part: str, price: str) -> Column:
        return F.coalesce(F.sum(part), F.lit(0)) + F.coalesce(F.sum(F.col("n") * F.col(price)), F.lit(0))

    return (
        priced.groupBy("row")
        .agg(
            F.max("id").alias(id_col),
            F.sum("n_tokens").alias("n_tokens"),
            total("n_known", "seen").alias("n_known"),
            total("base_sum", "base").alias("base_score"),
            total("score_sum", "score").alias("score"),
        )
        .select(id_col, "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), "base_score", "score")
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model that has not seen a fixed seventh of them."""
    held_out = key_share(F.col("doc_id"), 7) == 2
    scored = score(documents(spark, folder), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
