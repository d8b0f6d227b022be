"""Cross-entropy difference: how much better a model of target texts predicts a document than one of the corpus.

Both are bigram models over words with one vocabulary: every word that occurs at
least twice. All others count as one unknown word. Every pair of neighbours that
occurs at least twice is kept as well. After a word, those pairs share its chance
with all words by their own shares, so that the chances of the next word add up to 1.

Words and pairs, called items, are counted into tables that grow with the
corpus. A document's score is a sum over its items, found by a join with these
tables. What the most common items add is broadcast as well: that spares the
join most of its rows and all frequent keys, and changes no score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.hashing import BASE, mixed, word_hashes
from eventide.llm.tables import hash_filter, may_hold, written
from eventide.sources.tables import read_table, table_path

#: In place of the first word of a pair: the row counts a single word.
ALONE = -1
#: In place of a word: the row counts all words.
TOTAL = -1
#: In place of the second word of a pair: a text ends after the first.
END = -2
SIDES = ("corpus", "target")
#: Texts whose items are counted at once, which bounds the memory of a task.
TEXTS = 1000
#: Bits of the filter for rare items (32 MB). It lets a twentieth of the unknown items through at 14 million rare ones, more beyond.
FILTER_BITS = 1 << 28


def _words(text: bytes) -> np.ndarray:
    hashes = word_hashes(text).view(np.int64)
    return hashes & np.int64((1 << 63) - 1)


def _pairs(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A negative number for each pair of words; single words have positive ones."""
    hashes = mixed(before.view(np.uint64) * np.uint64(BASE) + word.view(np.uint64))
    return (hashes | np.uint64(1 << 63)).view(np.int64)


def _counted(texts: DataFrame) -> DataFrame:
    """(before, word, corpus, target): how often each repeated item occurs in `texts` (text, target), and the totals."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, TEXTS) for b in batches for k in range(0, b.num_rows, TEXTS)):
            found = [_words((t.as_py() or "").encode()) for t in batch["text"]]
            sizes = np.array([len(x) for x in found])
            words = np.concatenate([np.empty(0, np.int64), *found])
            target = np.repeat(batch["target"].to_numpy(zero_copy_only=False).astype(bool), sizes)
            inside = np.ones(len(words), bool)
            inside[(np.cumsum(sizes) - sizes)[sizes > 0]] = False
            second = np.flatnonzero(inside)
            pairs = _pairs(words[second - 1], words[second])
            for items, where, alone in ((words, np.arange(len(words)), True), (pairs, second, False)):
                _, first, place = np.unique(items, return_index=True, return_inverse=True)
                both = np.bincount(place, minlength=len(first))
                there = np.bincount(place[target[where]], minlength=len(first))
                word = words[where[first]]
                before = np.full(len(word), ALONE) if alone else words[where[first] - 1]
                # pairs with the same first word side by side take less space in the shuffle
                order = np.argsort(before)
                columns = [x[order] for x in (before, word, both - there, there)]
                if alone:
                    columns = [np.append(x, y) for x, y in zip(columns, (ALONE, TOTAL, (~target).sum(), target.sum()), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in columns], ["before", "word", *SIDES])

    counts = texts.mapInArrow(count, "before long, word long, corpus long, target long").groupBy("before", "word")
    counts = counts.agg(*[F.sum(side).alias(side) for side in SIDES])
    return written(counts.where(f"corpus + target > 1 or word = {TOTAL}"), "lm_scoring")


def _pair_items(before: str, word: str) -> Column:
    """`_pairs` of two columns."""

    @F.arrow_udf("bigint")
    def items(before: pa.Array, word: pa.Array) -> pa.Array:
        return pa.array(_pairs(before.to_numpy(), word.to_numpy()))

    return items(before, word)


def train(texts: DataFrame, weight: float = 5.0) -> tuple[DataFrame, float]:
    """Fit both models to `texts` (text, target: boolean): what each item adds to a score, and an unknown word's score.

    The table has (item, share, gain), with `share` an item's part of all words.
    After a word that starts n kept pairs, `weight` parts in n + `weight` go to
    all words by their shares, the others to the pairs. A word's own item holds
    what this weight adds to the score of the next word; as nothing follows the
    last word of a text, an item for its end takes that back. Null texts have no words.
    """
    counts = _counted(texts)
    known = counts.where((F.col("before") == ALONE) & (F.col("word") != TOTAL)).drop("before")
    total = counts.where(F.col("word") == TOTAL).select(*SIDES).first() or (0, 0)
    size, *seen = known.agg(F.count("*"), *[F.coalesce(F.sum(side), F.lit(0)) for side in SIDES]).first()
    share = lambda count, k: (count + 0.5) / (total[k] + 0.5 * (size + 1))
    unknown = float(np.log(share(total[1] - seen[1], 1)) - np.log(share(total[0] - seen[0], 0)))

    gain = F.log(share(F.col("target"), 1)) - F.log(share(F.col("corpus"), 0))
    words = known.select("word", *SIDES, gain.alias("gain"))
    of_second = words.select("word", *[F.col(side).alias(f"word_{side}") for side in SIDES], F.col("gain").alias("word_gain"))
    pairs = counts.where(F.col("before") != ALONE)
    starts = pairs.groupBy("before").agg(*[F.sum(side).alias(f"before_{side}") for side in SIDES])
    starts = written(starts.withColumn("rest", F.log(F.col("before_corpus") + weight) - F.log(F.col("before_target") + weight)), "lm_scoring")
    pairs = pairs.join(of_second, "word")
    chance = lambda side, k: (F.col(side) + weight * share(F.col(f"word_{side}"), k)) / weight
    pair_gain = F.log(chance("target", 1)) - F.log(chance("corpus", 0)) - F.col("word_gain")

    part = ((F.col("corpus") + F.col("target")) / F.lit(float(max(1, sum(total))))).alias("share")
    words = words.join(starts.select(F.col("before").alias("word"), "rest"), "word", "left")
    own = F.col("gain") - unknown + F.coalesce("rest", F.lit(0.0))
    ends = words.where("rest is not null").withColumn("end", F.lit(END).cast("long"))
    items = words.select(F.col("word").alias("item"), part, own.alias("gain"))
    items = items.union(pairs.select(_pair_items("before", "word"), part, pair_gain))
    items = items.union(ends.select(_pair_items("word", "end"), part, -F.col("rest")))
    return written(items, "lm_scoring"), unknown


def _parts(text: Column, common: tuple[np.ndarray, np.ndarray], wanted: np.ndarray) -> Column:
    """Number of words of a text, what its common items add up to, and its other items that `wanted` may hold."""
    shared = SparkSession.active().sparkContext.broadcast((*common, wanted))

    @F.arrow_udf("struct<words: int, gain: double, others: array<bigint>>")
    def parts(texts: pa.Array) -> pa.Array:
        known, gains, held = shared.value
        sizes, sums, others = [], [], []
        for text in texts:
            words = _words((text.as_py() or "").encode())
            items = np.concatenate([words, _pairs(words, np.append(words[1:], END))]) if len(words) else words
            places = np.searchsorted(known[:-1], items)
            found = known[places] == items
            rest = items[~found]
            sizes.append(len(words))
            sums.append(gains[places[found]].sum())
            others.append(rest[may_hold(held, rest.view(np.uint64))])
        columns = [pa.array(sizes, pa.int32()), pa.array(sums, pa.float64()), pa.array(others, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["words", "gain", "others"])

    return parts(text)


def loss_differences(
    docs: DataFrame,
    items: DataFrame,
    unknown: float,
    id_column: str = "doc_id",
    text_column: str = "text",
    common_share: float = 5e-7,
) -> DataFrame:
    """(doc_id, score) for every row of `docs`, with the two results of `train`.

    The score is the mean loss under the corpus model less that under the target
    model, in nats per word: above 0 for texts more like the target texts, 0
    without words. Items that make up more than `common_share` of all words are
    broadcast; there are at most 3 / `common_share`, and the others are joined.
    """
    common = items.where(F.col("share") > common_share).select("item", "gain").toPandas().sort_values("item")
    # One more place at the end, for items after the last one.
    common = (np.append(common["item"].to_numpy(np.int64), 0), np.append(common["gain"].to_numpy(float), 0.0))
    rare = items.where(F.col("share") <= common_share).select("item", "gain")
    parts = _parts(F.col(text_column), common, hash_filter(rare, "item", FILTER_BITS))
    found = docs.select(F.col(id_column).alias("doc_id"), F.monotonically_increasing_id().alias("row"), parts.alias("parts"))
    found = written(found.select("doc_id", "row", "parts.*"), "lm_scoring")
    more = found.select("row", F.explode("others").alias("item")).join(rare.withColumnRenamed("gain", "more"), "item")
    more = more.groupBy("row").agg(F.sum("more").alias("more"))
    mean = (F.col("gain") + F.coalesce("more", F.lit(0.0))) / F.col("words") + unknown
    return found.drop("others").join(more, "row", "left").select("doc_id", F.when(F.col("words") > 0, mean).otherwise(0.0).alias("score"))


def conversation_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, score) of every document, with all conversations as target texts and all documents as corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    turns = spark.read.parquet(table_path(data_dir, "conversations"))
    texts = docs.select("text", F.lit(False).alias("target")).union(turns.select("text", F.lit(True)))
    return loss_differences(docs, *train(texts))
