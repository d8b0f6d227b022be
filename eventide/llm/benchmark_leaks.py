"""Benchmark items that occur in training documents, also with small changes.

Windows as long as an item are compared with it by SimHash fingerprints of their
words. A fingerprint is cut into four blocks, so two that differ in at most
`max_bits` bits differ in at most a quarter of these in some block. Each item is
indexed under all such changes of each block, and an equality join finds every pair
within the distance. The similarity of the word shingles, weighted by how often each
occurs, then decides.

A window that passes the last test shares most of its shingles with items of its
length. A table of fixed size says which lengths a shingle's items have, so the
other windows need no fingerprint. It may let through too much, never too little.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.hashing import mixed, powers, shingle_hashes, word_hashes
from eventide.llm.tables import written
from eventide.sources.tables import read_table, table_path

SLOTS = 1 << 20
BLOCKS, BLOCK_BITS = 4, 16
WINDOW = "struct<start: int, length: int, window: bigint, fingerprint: bigint, shingles: array<bigint>>"


def _needed(shingles: int, similarity: float) -> int:
    """Shingles that two sets of this size must share to be that similar."""
    return int(np.ceil(2 * shingles * similarity / (1 + similarity) - 1e-9))


def _window(words: np.ndarray, start: int, width: int) -> dict:
    """Identity, fingerprint and shingles of a window; the k-th copy of a shingle is one of its own."""
    ones = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    shingles = np.sort(shingle_hashes(words, width))
    copy = np.arange(len(shingles)) - np.searchsorted(shingles, shingles)
    return {
        "start": start,
        "length": len(words),
        "window": int(np.sum(words * powers(len(words))).astype(np.int64)),
        "fingerprint": int(np.packbits(2 * ones > len(words), bitorder="little").view("<i8")[0]),
        "shingles": mixed(shingles + copy.astype(np.uint64)).view(np.int64),
    }


def _kind() -> pa.DataType:
    numbers = [("start", pa.int32()), ("length", pa.int32()), ("window", pa.int64()), ("fingerprint", pa.int64())]
    return pa.struct([*numbers, ("shingles", pa.list_(pa.int64()))])


def _whole(text: Column, width: int) -> Column:
    """The window that a whole text is; null with fewer than `width` words."""

    @F.arrow_udf(WINDOW)
    def window(texts: pa.Array) -> pa.Array:
        words = [word_hashes((t.as_py() or "").encode()) for t in texts]
        return pa.array([_window(w, 0, width) if len(w) >= width else None for w in words], _kind())

    return window(text)


def _length_table(items: DataFrame, width: int) -> np.ndarray:
    """For each slot of shingle hashes, a bit for each length (modulo 64) of the items with such a shingle."""

    @F.arrow_udf("array<int>")
    def slots(texts: pa.Array) -> pa.Array:
        hashes = (shingle_hashes(word_hashes(t.as_py().encode()), width) for t in texts)
        return pa.array([(h % SLOTS).astype(np.int32) for h in hashes], pa.list_(pa.int32()))

    bit = F.expr("shiftleft(1L, length % 64)")
    rows = items.select(F.explode(slots("text")).alias("slot"), bit.alias("bit")).groupBy("slot").agg(F.bit_or("bit").alias("bits"))
    found = rows.toPandas()
    table = np.zeros(SLOTS, np.uint64)
    table[found["slot"]] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def _windows(text: Column, table, lengths: list[int], width: int, similarity: float) -> Column:
    """The windows of a text that could be as similar as asked for to an item of their length."""
    needed = {n: _needed(n - width + 1, similarity) for n in lengths}
    fewest = min(needed.values(), default=1)

    def of(text: bytes, known: np.ndarray) -> Iterator[dict]:
        words = word_hashes(text)
        lengths_of = known[shingle_hashes(words, width) % np.uint64(SLOTS)]
        if np.count_nonzero(lengths_of) < fewest:
            return
        for n, least in needed.items():
            hits = np.concatenate([[0], np.cumsum((lengths_of >> np.uint64(n % 64)) & np.uint64(1), dtype=np.int64)])
            if hits[-1] >= least and len(words) >= n:
                for start in np.flatnonzero(hits[n - width + 1 :] - hits[: len(hits) - n + width - 1] >= least).tolist():
                    yield _window(words[start : start + n], start, width)

    @F.arrow_udf(f"array<{WINDOW}>")
    def windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = table.value
        for texts in batches:
            yield pa.array([list(of((t.as_py() or "").encode(), known)) for t in texts], pa.list_(_kind()))

    return windows(text)


def _blocks(fingerprint: str) -> Column:
    """The blocks of a fingerprint, each as a number."""
    return F.array(*[F.expr(f"shiftrightunsigned({fingerprint}, {BLOCK_BITS * k}) & {(1 << BLOCK_BITS) - 1}") for k in range(BLOCKS)])


def pairs_within(windows: DataFrame, items: DataFrame, max_bits: int) -> DataFrame:
    """(length, window, item) for all windows and items of one length whose fingerprints differ in at most `max_bits` bits.

    `windows` has (length, window, fingerprint), `items` (length, item, fingerprint).
    An item has thousands of keys, which Spark does not foresee, so they are shuffled
    and never broadcast.
    """
    changes = [sum(1 << b for b in bits) for k in range(max_bits // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), k)]
    near = F.transform(F.lit(changes), lambda c: F.col("bits").bitwiseXOR(c.cast("bigint")))
    keys = items.select("length", "item", F.col("fingerprint").alias("print"), F.posexplode(_blocks("fingerprint")).alias("block", "bits"))
    keys = keys.select("length", "item", "print", "block", F.explode(near).alias("bits"))
    probes = windows.select("length", "window", "fingerprint", F.posexplode(_blocks("fingerprint")).alias("block", "bits"))
    close = F.bit_count(F.col("print").bitwiseXOR(F.col("fingerprint"))) <= max_bits
    return probes.join(keys.hint("merge"), ["length", "block", "bits"]).where(close).select("length", "window", "item").distinct()


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
    max_bits: int = 19,
) -> DataFrame:
    """(doc_id, item_id, similarity, start): items (item_id, text) found in documents, with the best match's first word.

    Case and punctuation make no difference. Items shorter than one shingle
    match nothing, as their few words occur anywhere; so do null texts.
    Repeated documents and items with the same id are reported once; items
    without an id count as one whose id is null. A match that is similar enough,
    but whose fingerprint lies beyond `max_bits`, is missed: at 15 bits that were
    2 of 1,600 shortened items, at 19 none.
    """
    known = items.select("item_id", "text", F.inline(F.array(_whole(F.col("text"), shingle_words)))).where("length is not null")
    known = written(known, "benchmark_leaks")
    lengths = sorted(r["length"] for r in known.select("length").distinct().collect())
    table = docs.sparkSession.sparkContext.broadcast(_length_table(known, shingle_words))
    found = _windows(F.col(text_column), table, lengths, shingle_words, similarity)
    windows = written(docs.select(F.col(id_column).alias("doc_id"), F.inline(found)), "benchmark_leaks")

    whole = known.dropDuplicates(["window", "length"]).select("length", F.col("window").alias("item"), "fingerprint", F.col("shingles").alias("item_shingles"))
    distinct = windows.dropDuplicates(["window", "length"])
    pairs = pairs_within(distinct, whole, max_bits)
    shared = F.size(F.array_intersect("shingles", "item_shingles"))
    alike = shared / (2 * F.size("shingles") - shared)
    verified = (
        pairs.join(distinct.select("window", "length", "shingles"), ["window", "length"])
        .join(whole.drop("fingerprint"), ["item", "length"])
        .select("window", "length", "item", alike.alias("similarity"))
        .where(F.col("similarity") >= similarity)
        .join(known.select("item_id", "length", F.col("window").alias("item")), ["item", "length"])
        .select("window", "length", "item_id", "similarity")
        .distinct()
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("place")))
    leaks = windows.select("doc_id", "start", "length", "window").join(verified, ["window", "length"])
    return leaks.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.place")).alias("start")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    items = spark.read.parquet(table_path(data_dir, "benchmark")).select("item_id", "text")
    return find_leaks(read_table(spark, data_dir, "documents"), items)
