"""Repeated lines across documents, also with one word changed; the earliest occurrence stays.

Two lines within one word of each other have an equal variant: the line itself
or the line without one of its words. All variants are hashed and joined, and
the pairs found are verified word by word. One changed word leaves the first or
the last half of a line as it was, so only lines that share a half with another
line get variants; that loses no pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventide.llm.hashing import BASE, mixed, powers
from eventide.llm.tables import hash_filter, may_hold, written
from eventide.sources.tables import read_table

#: Punctuation on either side of a word, and after it only: before a digit, a point belongs to the number.
AROUND = "\"'()[]“”„‘’«»"
AFTER = ",.;:!?…"


def deletion_variants(line: bytes) -> np.ndarray:
    """Hashes of the whole line, and of the line without its first, second ... last word."""
    words = np.array([xxh64_intdigest(w) for w in line.split()], np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(len(words)), dtype=np.uint64)])
    later = (sums[-1] - sums[1:]) * np.uint64(pow(BASE, -1, 1 << 64))
    return mixed(np.concatenate([sums[-1:], sums[:-1] + later])).view(np.int64)


def within_one_word(a: list[bytes], b: list[bytes]) -> bool:
    """Whether one inserted, dropped or replaced word, or none, makes two lines equal."""
    if abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def _halves(words: list[bytes]) -> set[int]:
    """Hashes of the first and last words that a line has in common with any line one word away."""
    n = len(words)
    found = set()
    for size in {(n - 1) // 2, n // 2}:
        found.add(xxh64_intdigest(b" ".join(words[:size]), size))
        found.add(xxh64_intdigest(b" ".join(words[n - size :]), -size % (1 << 32)))
    return found


def _plain(words: list[bytes]) -> bytes:
    """Words with single spaces, without the punctuation around them; signs that stand alone or belong to a number stay."""
    words = [w.decode() for w in words]
    return " ".join(w.lstrip(AROUND).rstrip(AROUND + AFTER) or w for w in words).encode()


def _marks(text: Column, min_words: int) -> Column:
    """For each line with a word: its number, hash and, from `min_words` words on, the hashes of its halves."""

    @F.arrow_udf("array<struct<number: int, line: bigint, halves: array<bigint>>>")
    def marks(texts: pa.Array) -> pa.Array:
        ends, numbers, lines, half_ends, halves = [0], [], [], [0], []
        for text in texts:
            for number, line in enumerate((text.as_py() or "").encode().split(b"\n")):
                words = line.split()
                if words:
                    numbers.append(number)
                    lines.append(xxh64_intdigest(line.strip() if len(words) >= min_words else _plain(words)))
                    halves.extend(_halves(words) if len(words) >= min_words else ())
                    half_ends.append(len(halves))
            ends.append(len(numbers))
        hashes = lambda values: pa.array(np.array(values, np.uint64).view(np.int64))
        parts = pa.ListArray.from_arrays(pa.array(half_ends, pa.int32()), hashes(halves))
        rows = pa.StructArray.from_arrays([pa.array(numbers, pa.int32()), hashes(lines), parts], ["number", "line", "halves"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return marks(text)


def _contents(text: Column, wanted: np.ndarray) -> Column:
    """(line, content) for the lines of a text whose hashes `wanted` may hold, with single spaces between words."""

    @F.arrow_udf("array<struct<line: bigint, content: string>>")
    def contents(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            lines = (text.as_py() or "").encode().split(b"\n")
            hashes = np.array([xxh64_intdigest(line.strip()) for line in lines], np.uint64)
            here = np.flatnonzero(may_hold(wanted, hashes))
            found.append([{"line": hashes[i].astype(np.int64), "content": b" ".join(lines[i].split()).decode()} for i in here])
        return pa.array(found, pa.list_(pa.struct([("line", pa.int64()), ("content", pa.string())])))

    return contents(text)


def _near_lines(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """(line): hashes of lines that have an earlier line one word away."""
    halves = marks.select("line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a != b")
    shared = written(shared.select("half"), "line_dedup")
    partnered = written(halves.join(shared, "half", "left_semi").select("line").distinct(), "line_dedup")
    contents = docs.select(F.inline(_contents(F.col("text"), hash_filter(partnered, "line"))))
    contents = contents.groupBy("line").agg(F.min("content").alias("content"))
    firsts = marks.join(partnered, "line", "left_semi").groupBy("line").agg(F.min(F.struct("doc_id", "key", "number")).alias("first"))
    texts = written(firsts.join(contents, "line"), "line_dedup")

    @F.arrow_udf("array<bigint>")
    def variants(contents: pa.Array) -> pa.Array:
        return pa.array([deletion_variants(c.as_py().encode()) for c in contents], pa.list_(pa.int64()))

    found = texts.repartition("line").select("line", F.posexplode(variants("content")).alias("gap", "variant"))
    found = written(found, "line_dedup")
    common = found.groupBy("variant").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a != b")
    found = found.join(common.select("variant"), "variant", "left_semi").join(texts.select("line", "first"), "line")
    found = written(found.select("variant", "gap", F.struct("first", "line").alias("own")), "line_dedup")
    # Lines without the same word, and the whole line they then equal, are one word apart: compare with the earliest.
    by_gap = found.groupBy("variant", "gap").agg(F.min("own").alias("earliest"))
    whole = by_gap.where("gap = 0").select("variant", F.col("earliest").alias("whole"))
    cut = by_gap.where("gap > 0").groupBy("variant").agg(F.min("earliest").alias("cut"))
    witness = by_gap.join(whole, "variant", "left").join(cut, "variant", "left")
    other = F.when(F.col("gap") > 0, F.least("earliest", "whole")).otherwise(F.least("earliest", "cut"))
    witness = witness.select("variant", "gap", other.alias("other"))
    pairs = found.join(witness, ["variant", "gap"]).where("other < own")
    pairs = pairs.select(F.col("own.line").alias("line"), F.col("other.line").alias("earlier")).distinct()

    @F.arrow_udf("boolean")
    def close(a: pa.Array, b: pa.Array) -> pa.Array:
        split = lambda x: x.as_py().encode().split()
        return pa.array([within_one_word(split(x), split(y)) for x, y in zip(a, b, strict=True)], pa.bool_())

    both = pairs.join(texts.select("line", "content"), "line").join(
        texts.select(F.col("line").alias("earlier"), F.col("content").alias("before")), "earlier"
    )
    return both.where(close("content", "before")).select("line").distinct()


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 8) -> DataFrame:
    """(doc_id, key, numbers): the lines, from 0, of each document that repeat an earlier line.

    Lines come in the order of document ids, then of their place. Lines of at
    least `min_words` words also repeat a line that differs in one word; shorter
    ones repeat a line with the same words, whatever the white space between them
    and the punctuation around them. Lines without words are never repeated.
    `key` is a hash of the text: rows with the same id and text count as one
    document.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("key"), text.alias("text"))
    marks = written(texts.select("doc_id", "key", F.inline(_marks(F.col("text"), min_words))), "line_dedup")
    place = F.struct("doc_id", "key", "number")
    counts = marks.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    again = counts.where("first != last").select("line", "first")
    near = written(_near_lines(texts, marks), "line_dedup")
    copies = marks.join(again, "line").where(place != F.col("first")).select("doc_id", "key", "number")
    changed = marks.join(near, "line", "left_semi").select("doc_id", "key", "number")
    return copies.union(changed).groupBy("doc_id", "key").agg(F.sort_array(F.collect_set("number")).alias("numbers"))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 8) -> DataFrame:
    """All columns of `docs`, without the lines that repeat an earlier line, and `dropped_lines`, their number.

    A document of which nothing is left has an empty text; null texts stay null.
    """
    found = written(repeated_lines(docs, id_column, text_column, min_words), "line_dedup")
    found = found.select(F.struct("doc_id", "key").alias("_document"), F.col("numbers").alias("_numbers"))
    text = F.col(text_column)
    own = F.struct(F.col(id_column).alias("doc_id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("key"))
    joined = docs.withColumn("_own", own).join(found, F.col("_own").eqNullSafe(F.col("_document")), "left")
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("_numbers", i))
    left = F.when(F.col("_numbers").isNull(), text).otherwise(F.array_join(kept, "\n"))
    count = F.when(F.col("_numbers").isNull(), 0).otherwise(F.size("_numbers"))
    return joined.withColumns({text_column: left, "dropped_lines": count}).drop("_own", "_document", "_numbers")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
