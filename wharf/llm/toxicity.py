"""Toxicity scores from a support vector machine with a gapped subsequence kernel."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.corpus import documents, key_share, keyed_texts, slices, table, text_or_empty

# Subsequences of three characters within a stretch of five; each character skipped costs DECAY.
STRETCH, DECAY = 5, 0.6
SYMBOLS = 101  # characters are told apart up to their code's remainder
# One landmark for every few toxic texts, so that few texts are not learnt by heart, within these bounds.
TEXTS_EACH, FEWEST, LANDMARKS = 4, 12, 96
# Kernel values up to this are taken for chance; those above are stretched to 0 to 1.
FLOOR = 0.5
# Labelled documents that the classifier is fitted on, at most.
SAMPLE_ROWS = 8000
STEM = 5  # characters
SAME = 0.7  # landmarks more alike than this are taken once
REGULARIZATION, STEPS = 1e-3, 50
REMEMBERED = 700_000
TEXTS = 250  # read at a time
NOT_IN_WORDS = re.compile(r"[\W_]+")


def letters(word: str) -> str:
    """The word without punctuation, even inside it, after a sign for its start."""
    return "^" + NOT_IN_WORDS.sub("", word)


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The gapped subsequences of equally long words: their numbers (a row per word) and weights.

    Weights are scaled so that a word's kernel value with itself is 1, or more
    where a subsequence repeats.
    """
    symbols = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.int64) % SYMBOLS
    size = symbols.shape[1]
    places = [(i, j, k) for i in range(size) for j, k in combinations(range(i + 1, min(i + STRETCH, size)), 2)]
    if not places:
        return np.zeros((len(words), 0), np.int64), np.zeros(0)
    first, second, third = np.array(places).T
    weights = DECAY ** (third - first - 2.0)
    numbers = (symbols[:, first] * SYMBOLS + symbols[:, second]) * SYMBOLS + symbols[:, third]
    return numbers, weights / np.sqrt((weights**2).sum())


class Kernel:
    """Similarity of words to the landmarks, by the subsequences they share."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        found = [subsequences([letters(word)]) for word in landmarks]
        numbers = np.unique(np.concatenate([np.zeros(0, np.int64), *(n[0] for n, _ in found)]))
        self.row = np.zeros(SYMBOLS**3, np.int32)
        self.row[numbers] = np.arange(1, len(numbers) + 1)
        self.weights = np.zeros((len(numbers) + 1, len(landmarks)), np.float32)
        for i, (n, w) in enumerate(found):
            np.add.at(self.weights[:, i], self.row[n[0]], w)
        self.known: dict[str, np.ndarray | None] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def compare(self, words: list[str]) -> Iterator[tuple[str, np.ndarray]]:
        """The words that resemble a landmark, with their kernel values."""
        groups = defaultdict(list)
        for word in words:
            groups[len(own := letters(word))].append((word, own))
        for group in groups.values():
            for start in range(0, len(group), 2**20 // len(group[0][1]) + 1):
                part = group[start : start + 2**20 // len(group[0][1]) + 1]
                numbers, weights = subsequences([own for _, own in part])
                rows = self.row[numbers]
                # Words that share too little to reach the floor need no closer look.
                near = np.flatnonzero((rows > 0) @ weights**2 >= FLOOR**2)
                values = np.zeros((len(near), len(self.landmarks)), np.float32)
                for place, w in enumerate(weights):
                    values += np.float32(w) * self.weights[rows[near, place]]
                for i in np.flatnonzero(values.max(1, initial=0) >= FLOOR):
                    yield part[near[i]][0], np.clip((values[i] - FLOOR) / (1 - FLOOR), 0, 1)

    def features(self, texts: list[str]) -> np.ndarray:
        """Kernel values of texts with all landmarks: for each, the sum over its different words."""
        words = [set(text.lower().split()) for text in texts]
        new = set().union(*words).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set().union(*words)
        self.known.update(dict.fromkeys(new))
        self.known.update(self.compare(list(new)))
        found = np.zeros((len(texts), len(self.landmarks)))
        for row, own in zip(found, words, strict=True):
            for values in (v for v in map(self.known.__getitem__, own) if v is not None):
                row += values
        return found


def evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-likelihood ratio of words that occur in so many toxic and clean texts, against equal shares in both.

    A word that no clean text has counts in full. Words with a smaller share in toxic texts get 0.
    """

    def fit(found: np.ndarray, size: int, share: np.ndarray) -> np.ndarray:
        rest = size - found
        return found * np.log(np.maximum(found, 1) / (size * share)) + rest * np.log(np.maximum(rest, 1) / np.maximum(size * (1 - share), 1e-9))

    share = (toxic + clean) / (n_toxic + n_clean)
    return np.where(toxic * n_clean > clean * n_toxic, fit(toxic, n_toxic, share) + fit(clean, n_clean, share), 0.0)


def choose_landmarks(texts: list[str], toxic: np.ndarray) -> list[str]:
    """The words and stems that stand out most in toxic texts, leaving out those that resemble one already taken."""
    counts = {label: Counter() for label in (True, False)}
    for text, label in zip(texts, toxic, strict=True):
        words = {NOT_IN_WORDS.sub("", word) for word in text.lower().split()}
        counts[bool(label)].update(words | {word[:STEM] for word in words})
    words = [word for word in counts[True] if len(word) > 2]
    found = (np.array([counts[label][word] for word in words], float) for label in (True, False))
    ranked = sorted(zip(evidence(*found, int(toxic.sum()), int((~toxic).sum())), words, strict=True), reverse=True)
    most = min(max(int(toxic.sum()) // TEXTS_EACH, FEWEST), LANDMARKS)
    chosen: list[str] = []
    for ratio, word in ranked:
        if ratio <= 0 or len(chosen) == most:
            break
        if not any(values.max() >= (SAME - FLOOR) / (1 - FLOOR) for _, values in Kernel(chosen).compare([word])):
            chosen.append(word)
    return chosen


@dataclass
class Classifier:
    """A linear machine on Nyström features, and the logistic curve that turns margins into scores."""

    kernel: Kernel
    weights: np.ndarray
    slope: float
    offset: float

    def scores(self, texts: list[str]) -> np.ndarray:
        margins = self.kernel.features(texts) @ self.weights
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def train_machine(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of least squared hinge loss, both classes counting alike; ``y`` is -1 or 1.

    Each step solves for the texts inside the margin (Newton's method).
    """
    x = np.append(x, np.ones((len(x), 1)), 1)
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    w = np.zeros(x.shape[1])
    for _ in range(STEPS):
        active = share * (y * (x @ w) < 1)
        found = np.linalg.solve((x * active[:, None]).T @ x + REGULARIZATION * np.eye(len(w)), x.T @ (active * y))
        if np.allclose(found, w):
            break
        w = (found + w) / 2
    return w[:-1]


def fit(texts: list[str], toxic: np.ndarray) -> Classifier:
    """Fit the classifier to labelled texts. A text's kernel is the sum over its sentences' words."""
    kernel = Kernel(choose_landmarks(texts, toxic))
    if not kernel.landmarks or toxic.all():
        rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return Classifier(kernel, np.zeros(len(kernel.landmarks)), 1.0, float(np.log(rate / (1 - rate))))
    between = kernel.features(kernel.landmarks)
    values, vectors = np.linalg.eigh((between + between.T) / 2)
    nystroem = vectors / np.sqrt(np.maximum(values, 0.1))
    x = np.concatenate([kernel.features(texts[i : i + TEXTS]) for i in range(0, len(texts), TEXTS)])
    weights = nystroem @ train_machine(x @ nystroem, np.where(toxic, 1, -1))
    return Classifier(kernel, weights, *calibrate(x @ weights, toxic))


def calibrate(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that best predicts the labels (Newton steps)."""
    x, beta = np.stack([margins, np.ones(len(margins))], 1), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        beta += np.linalg.solve(hessian, x.T @ (toxic - p) - 1e-2 * beta)
    return float(max(beta[0], 0.0)), float(beta[1])


def learn(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> Classifier:
    """Fit a classifier on at most ``sample_rows`` labelled rows, drawn by a hash of the text.

    Rows with a null label are left out. Without labels of both kinds every text
    gets the same score.
    """
    known = labelled.where(F.col(f"`{label_col}`").isNotNull()).select(text_or_empty(text_col).alias("text"), (F.col(f"`{label_col}`") == 1).alias("toxic"))
    total = known.count()
    share = int(2**31 * min(1.0, sample_rows / max(total, 1)))
    drawn = known.where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(2**31)) < share).limit(sample_rows).toArrow()
    return fit(drawn.column("text").to_pylist(), np.array(drawn.column("toxic").to_pylist(), bool))


def score(df: DataFrame, classifier: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``score`` (0 to 1, higher is more likely toxic) of every row.

    Null and empty texts get the score of a text without any insult. Other
    columns never take part. An empty table gives no rows.
    """
    shared = df.sparkSession.sparkContext.broadcast(classifier)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, TEXTS):
            scores = shared.value.scores(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], ["id", "score"])

    texts = keyed_texts(df, id_col, text_col)
    return texts.mapInArrow(apply, f"id {texts.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def keep_civil(df: DataFrame, classifier: Classifier, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows that score under ``threshold``, with all their columns."""
    shared, at = df.sparkSession.sparkContext.broadcast(classifier), df.columns.index(text_col)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, TEXTS):
            scores = shared.value.scores([text or "" for text in batch.column(at).to_pylist()])
            yield batch.filter(pa.array(scores < threshold))

    return df.mapInArrow(select, df.schema)


def labelled_documents(spark: SparkSession, folder: str, docs: DataFrame, keep: Column) -> DataFrame:
    """Texts and toxicity labels of the documents with a label where ``keep`` holds."""
    labels = table(spark, folder, "labels").where(keep).select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(labels, "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents; a fixed fifth of the labels is held out."""
    held_out = key_share(F.col("doc_id"), 5) == 0
    docs = documents(spark, folder)
    scored = score(docs, learn(labelled_documents(spark, folder, docs, ~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
