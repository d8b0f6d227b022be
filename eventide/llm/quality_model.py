"""Quality classifier: a linear model over n-gram indicators scaled by Naive Bayes log-count ratios.

Documents are read as sequences of character classes (capital, other letter,
digit, white space; any other character stands for itself), so that the model
learns how junk looks and not which words it is about. An n-gram is present or
absent. Its indicator is scaled by the log ratio of its shares in good and bad
documents, and a support vector machine is fitted to the scaled indicators.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from eventide.sources.tables import read_table, table_path

BUCKETS = 1 << 16
ORDERS = (1, 2, 3, 4)
#: Bytes to classes: letters, also those outside ASCII, digits and white space are one class each.
CLASSES = np.arange(256, dtype=np.uint64)
CLASSES[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = ord("a")
CLASSES[ord("A") : ord("Z") + 1] = ord("A")
CLASSES[ord("0") : ord("9") + 1] = ord("0")
CLASSES[[*b" \t\n\v\f\r"]] = ord(" ")
MIX = np.uint64(0x9E3779B97F4A7C15)


def present_grams(text: bytes) -> np.ndarray:
    """Sorted bucket numbers of the n-grams that occur in a text, and of words repeated 2, 3, 4 ... 9 times in a row."""
    classes = CLASSES[np.frombuffer(text, np.uint8)]
    present = np.zeros(BUCKETS, bool)
    gram = np.zeros(len(classes), np.uint64)
    for order in ORDERS[: len(classes)]:
        gram = gram[: len(classes) - order + 1] * np.uint64(257) + classes[order - 1 :] + np.uint64(1)
        present[(gram * MIX) >> np.uint64(48)] = True
    words = text.split()
    same = np.fromiter((a == b for a, b in zip(words, words[1:])), bool, max(0, len(words) - 1))
    for times in range(2, 10):
        present[times] |= same.any()
        same = same[1:] & same[:-1]  # true where one more word is the same
    return np.flatnonzero(present)


@dataclass(frozen=True)
class QualityModel:
    """Weight of each n-gram, offset, and the slope and offset that turn a margin into a chance."""

    weights: np.ndarray
    offset: float
    slope: float
    shift: float

    def score(self, grams: np.ndarray) -> float:
        margin = self.weights[grams].sum() / np.sqrt(max(1, len(grams))) + self.offset
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -500, 500))))


def fit(documents: list[np.ndarray], good: np.ndarray, penalty: float = 1.0, rounds: int = 20, seed: int = 7) -> QualityModel:
    """Fit the model to the n-grams of documents and their labels (True: good).

    Dual coordinate descent for the hinge loss: each step sets one document's
    multiplier, between 0 and `penalty`, to its best value given the others.
    With one class only, or none, every score is that class's share.
    """
    share = (good.sum() + 1) / (len(good) + 2)
    if not 0 < good.sum() < len(good):
        return QualityModel(np.zeros(BUCKETS), 0.0, 0.0, float(np.log(share / (1 - share))))
    counts = [np.bincount(np.concatenate([d for d, g in zip(documents, good, strict=True) if g == side] or [[]]).astype(int), minlength=BUCKETS) + 1.0 for side in (True, False)]
    ratio = np.log(counts[0] / (good.sum() + 2)) - np.log(counts[1] / ((~good).sum() + 2))
    values = [np.append(ratio[d] / np.sqrt(max(1, len(d))), 1.0) for d in documents]
    places = [np.append(d, BUCKETS) for d in documents]
    sign = np.where(good, 1.0, -1.0)
    squares = np.array([v @ v for v in values])
    weights, multipliers = np.zeros(BUCKETS + 1), np.zeros(len(documents))
    order = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in order.permutation(len(documents)):
            slack = 1 - sign[i] * (weights[places[i]] @ values[i])
            best = min(max(multipliers[i] + slack / squares[i], 0.0), penalty)
            if best != multipliers[i]:
                weights[places[i]] += (best - multipliers[i]) * sign[i] * values[i]
                multipliers[i] = best
    margins = np.array([weights[p] @ v for p, v in zip(places, values, strict=True)])
    slope, shift = _calibrated(margins, good)
    return QualityModel(weights[:-1] * ratio, float(weights[-1]), slope, shift)


def _calibrated(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best, by Newton's method."""
    x = np.stack([margins, np.ones_like(margins)], axis=1)
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    ends = np.array([1.0, 0.0])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ ends, -30, 30)))
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-3 * np.eye(2)
        ends = ends - np.linalg.solve(curve, x.T @ (chance - target))
    return float(ends[0]), float(ends[1])


@F.arrow_udf(BinaryType())
def _gram_bytes(texts: pa.Array) -> pa.Array:
    return pa.array([present_grams((t.as_py() or "").encode()).astype(np.int32).tobytes() for t in texts], pa.binary())


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 8_000) -> QualityModel:
    """Fit the model to labelled documents (docs: doc_id, text; labels: doc_id, quality 0 or 1).

    At most `max_documents` documents are used, those with the smallest hashes
    of their ids; their n-grams are what the session's driver gets. Rows
    without an id or a label are not used.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    rows = docs.join(F.broadcast(chosen), "doc_id").select(_gram_bytes("text").alias("grams"), "quality", "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["grams"]))
    return fit([np.frombuffer(r["grams"], np.int32) for r in rows], np.array([r["quality"] == 1 for r in rows], bool))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Chance, 0 to 1, that a text is of good quality; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(present_grams((t.as_py() or "").encode())) for t in texts], pa.float64())

    return score(text)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of all, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def corpus_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """The model fitted to the labelled documents of a data folder that are not held out."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "quality")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return train(docs, labels.where(~is_held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether the model could have seen its label."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", quality_score(F.col("text"), corpus_model(spark, data_dir)).alias("score"))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
