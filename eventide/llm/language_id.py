"""Language of each word, and of a document, by a linear-chain conditional random field.

A word's label depends on its prefixes and suffixes, its character n-grams and
the word itself (the lexicon), and on the labels of its neighbours, so that a
text which switches language is labelled in stretches. Forward-backward gives
each word's chances; a document's language is the one with the largest sum, and
the first in alphabetical order of several such.

A text is one chain. It is worked on in segments of `LENGTH` words, very many at a
time: each segment's effect on the chain is a small matrix, and these, multiplied in
order, say what reaches a segment from either side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from eventide.sources.tables import read_table

#: Words are runs of letters with the marks that belong to them.
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
LENGTH = 64
BUCKETS = 1 << 17
#: Words whose scores a task remembers, and the longest of them.
REMEMBERED, REMEMBERED_LETTERS = 200_000, 40
UNKNOWN = "und"


def features(word: str) -> list[int]:
    """Bucket numbers of the word, its affixes of 1 to 3 letters and all its trigrams."""
    affixes = [word, *(f"<{word[:n]}" for n in (1, 2, 3)), *(f"{word[-n:]}>" for n in (1, 2, 3))]
    return [xxh32_intdigest(x) % BUCKETS for x in (*affixes, *(word[i : i + 3] for i in range(len(word) - 2)))]


def chances(potentials: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label chances (sequence, step, label) and summed chances of label pairs, by forward-backward.

    `potentials` and `transitions` are positive.
    """
    n, steps, labels = potentials.shape
    ahead, behind = np.empty_like(potentials), np.ones_like(potentials)
    state = np.ones((n, labels))
    for t in range(steps):
        state = (state @ transitions if t else state) * potentials[:, t]
        state /= state.sum(axis=1, keepdims=True)
        ahead[:, t] = state
    for t in range(steps - 2, -1, -1):
        state = (behind[:, t + 1] * potentials[:, t + 1]) @ transitions.T
        behind[:, t] = state / state.sum(axis=1, keepdims=True)
    single = ahead * behind
    pairs = np.zeros_like(transitions)
    for t in range(steps - 1):
        after = behind[:, t + 1] * potentials[:, t + 1]
        scale = np.einsum("ni,ij,nj->n", ahead[:, t], transitions, after)
        pairs += ahead[:, t].T @ (after / scale[:, None])
    return single / single.sum(axis=2, keepdims=True), pairs * transitions


def _scaled(values: np.ndarray) -> np.ndarray:
    """Each row (all but the first axis) divided by its sum."""
    return values / values.sum(axis=tuple(range(1, values.ndim)), keepdims=True)


def chained(potentials: np.ndarray, sizes: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Label chances (word, label) of texts, given one after the other with `sizes` words each; every text is one chain."""
    labels = potentials.shape[1]
    parts = -(-sizes // LENGTH)
    first = np.cumsum(parts) - parts
    places = np.repeat(first * LENGTH - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(potentials))
    steps = np.zeros((parts.sum() * LENGTH, labels))
    steps[places] = potentials
    steps = steps.reshape(-1, LENGTH, labels)
    used = steps.any(axis=2)

    # What a segment does to the chances of the label before it; only a text's last segment has unused steps.
    start = np.zeros(len(steps), bool)
    start[first[parts > 0]] = True
    effect = np.tile(np.eye(labels), (len(steps), 1, 1))
    longer = np.flatnonzero(np.repeat(parts > 1, parts))
    product = effect[longer]
    for t in range(LENGTH):
        moved = product @ transitions
        if t == 0:
            moved[start[longer]] = np.eye(labels)
        after = _scaled(moved * np.where(used[longer, t, None], steps[longer, t], 1)[:, None])
        product = np.where(used[longer, t, None, None], after, product)
    effect[longer] = product

    before, behind = np.ones((len(steps), labels)), np.ones((len(steps), labels))
    for k in range(1, parts.max(initial=0)):
        here = first[parts > k] + k
        before[here] = _scaled(np.einsum("ni,nij->nj", before[here - 1], effect[here - 1]))
        here = (first + parts)[parts > k] - k
        behind[here - 1] = _scaled(np.einsum("nij,nj->ni", effect[here], behind[here]))

    found = np.empty_like(steps)
    state = before
    for t in range(LENGTH):
        moved = state @ transitions
        if t == 0:
            moved[start] = 1
        state = np.where(used[:, t, None], _scaled(moved * np.where(used[:, t, None], steps[:, t], 1)), state)
        found[:, t] = state
    state = behind
    for t in range(LENGTH - 1, -1, -1):
        found[:, t] *= state
        state = np.where(used[:, t, None], _scaled((state * np.where(used[:, t, None], steps[:, t], 1)) @ transitions.T), state)
    return _scaled(found.reshape(-1, labels)[places])


def _numbered(texts: list[list[str]]) -> tuple[np.ndarray, list[str]]:
    """Every word as a number, and the word of each number."""
    numbers: dict[str, int] = {}
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for t in texts for w in t), np.int64)
    return words, list(numbers)


def _sums(weights: np.ndarray, found: list[list[int]]) -> np.ndarray:
    """Summed weights (word, label) of the features of each word."""
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    places = np.fromiter((b for f in found for b in f), np.int64, sizes.sum())
    return np.add.reduceat(weights[places], np.cumsum(sizes) - sizes, axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, feature weights (bucket, language) and transition weights."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def predictor(self) -> Callable[[list[str]], list[tuple[str, float]]]:
        """A function that gives language and mean chance of each text; (`und`, 0) for texts without letters.

        It remembers the scores of words from one call to the next.
        """
        remembered: dict[str, np.ndarray] = {}

        def potentials(words: list[str]) -> np.ndarray:
            new = [w for w in words if w not in remembered]
            scores = _sums(self.weights, [features(w) for w in new]) if new else []
            fresh = dict(zip(new, scores, strict=True))
            found = np.array([fresh[w] if w in fresh else remembered[w] for w in words])
            if len(remembered) + len(new) > REMEMBERED:
                remembered.clear()
            remembered.update((w, s.copy()) for w, s in list(fresh.items())[:REMEMBERED] if len(w) <= REMEMBERED_LETTERS)
            return np.exp(found - found.max(axis=1, keepdims=True)).clip(1e-12)

        def predict(texts: list[str]) -> list[tuple[str, float]]:
            words = [LETTERS.findall(t.lower()) for t in texts]
            sizes = np.array([len(w) for w in words], np.int64)
            numbers, known = _numbered(words)
            if not len(numbers) or not self.languages:
                return [(UNKNOWN, 0.0)] * len(texts)
            found = chained(potentials(known)[numbers], sizes, np.exp(self.transitions))
            text = np.repeat(np.arange(len(texts)), sizes)
            totals = np.stack([np.bincount(text, found[:, k], len(texts)) for k in range(len(self.languages))], axis=1)
            return [
                (self.languages[t.argmax()], min(1.0, float(t.max() / n))) if n else (UNKNOWN, 0.0)
                for t, n in zip(totals, sizes, strict=True)
            ]

        return predict

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        return self.predictor()(texts)


def fit(texts: list[str], languages: list[str], rounds: int = 6, rate: float = 0.3, stretch: int = 16, seed: int = 3) -> LanguageModel:
    """Fit the model to texts of one language each by adaptive gradient steps.

    Stretches of `stretch` words from all texts are shuffled into sequences, so
    that the model sees changes of language and learns how rare they are.
    """
    names = sorted(set(languages))
    words = [LETTERS.findall(t.lower()) for t in texts]
    numbers, distinct = _numbered(words)
    known = [features(w) for w in distinct]
    labels = np.repeat([names.index(x) for x in languages], [len(w) for w in words]).astype(np.int64)
    count = -(-len(numbers) // LENGTH) * LENGTH
    numbers, labels = np.resize(numbers, count), np.resize(labels, count)
    weights, transitions = np.zeros((BUCKETS, len(names))), np.zeros((len(names), len(names)))
    if not count or len(names) < 2:
        return LanguageModel(names, weights, transitions)
    seen, pairs_seen = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    order = np.random.default_rng(seed)
    for _ in range(rounds):
        dealt = order.permutation(np.arange(count).reshape(-1, stretch)).reshape(-1, LENGTH)
        for rows in np.array_split(dealt, len(dealt) // 256 + 1):
            here, wanted = numbers[rows], np.eye(len(names))[labels[rows]]
            used, place = np.unique(here, return_inverse=True)
            place = place.reshape(here.shape)
            own = [known[w] for w in used]
            single, pairs = chances(np.exp(_sums(weights, own).clip(-30, 30))[place], np.exp(transitions))
            gap = (wanted - single).reshape(-1, len(names))
            gap = np.stack([np.bincount(place.ravel(), gap[:, k], len(used)) for k in range(len(names))], axis=1)
            gap = np.repeat(gap, [len(f) for f in own], axis=0)
            used, place = np.unique(np.concatenate(own), return_inverse=True)
            step = np.stack([np.bincount(place, gap[:, k], len(used)) for k in range(len(names))], axis=1) / len(rows)
            seen[used] += step**2
            weights[used] += rate * step / np.sqrt(seen[used])
            step = (np.einsum("nti,ntj->ij", wanted[:, :-1], wanted[:, 1:]) - pairs) / len(rows)
            pairs_seen += step**2
            transitions += rate * step / np.sqrt(pairs_seen)
    return LanguageModel(names, weights.astype(np.float32), transitions)


def train(docs: DataFrame, per_language: int = 200, max_chars: int = 20_000) -> LanguageModel:
    """Fit the model to a sample of rows (text, lang), which is what the session's driver gets.

    For each language these are the `per_language` different texts with the smallest
    hashes, out of those of at most `max_chars` characters, so that a rare language is
    learned like a common one. Rows without a text or a language are not used.
    """
    usable = docs.where(F.col("lang").isNotNull() & (F.length("text") <= max_chars)).select("text", "lang", F.xxhash64("text").alias("hash"))
    order = Window.partitionBy("lang").orderBy("hash")
    hashes = usable.select("lang", "hash").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    chosen = usable.join(F.broadcast(hashes.drop("place")), ["lang", "hash"], "left_semi").select("text", "lang").distinct()
    rows = sorted((r["text"], r["lang"]) for r in chosen.collect())
    return fit([r[0] for r in rows], [r[1] for r in rows])


def language(text: Column, model: LanguageModel) -> Column:
    """struct(lang, score) of a string column; `und` with score 0 for null texts and texts without letters."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predicted = shared.value.predictor()
        for texts in batches:
            found = []
            for start in range(0, len(texts), 256):
                found += predicted([t.as_py() or "" for t in texts[start : start + 256]])
            yield pa.array([{"lang": x, "score": s} for x, s in found], pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return predict(text)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether the model could have seen its label."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(~is_held_out(F.col("doc_id"))))
    found = docs.select("doc_id", language(F.col("text"), model).alias("found"))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")
