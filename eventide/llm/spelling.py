"""Spelling variants: words one letter apart, each pointed at its most frequent neighbour.

Of two words one edit apart, at least one half of the first is also in the
second: its right half ends it or its left half begins it. So words are dealt
out by their halves, and each task indexes the words it gets as one text, every
word between delimiters. A suffix array of that text gives every pattern an
interval of ranks, which one more letter in front narrows. A search narrows the
interval by the exact half, then goes on over the other half and allows one
letter to be inserted, left out or replaced. The left halves are searched in the
same way in the words read backwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import written
from eventide.operators.ordered import complete_groups

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words searched for at once, which bounds the memory for their intervals.
SEARCHES = 4096
END, DELIMITER = 0, 1


class RankIndex:
    """Suffix ranks of distinct words, each between delimiters, for searches from a word's end to its start."""

    def __init__(self, words: list[str]) -> None:
        text = "\x01" + "\x01".join(words) + "\x01\x00"
        symbols = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        self.size = len(symbols)
        suffixes = _suffix_array(symbols)
        before = symbols[suffixes - 1]
        self.letters = np.unique(symbols)[2:]
        #: (letter before a suffix, rank of the suffix) in order: the place of a pair is the rank of the suffix with that letter.
        self.steps = np.sort(before * (self.size + 1) + np.arange(self.size))
        starts = np.cumsum([0, *(len(w) + 1 for w in words)])
        word_at = np.full(self.size, -1)
        word_at[starts[:-1]] = np.arange(len(words))
        self.word_of = word_at[suffixes]

    def extend(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank intervals of the patterns that have `letter` in front of those of the intervals [low, high)."""
        first = np.asarray(letter, np.int64) * (self.size + 1)
        return np.searchsorted(self.steps, first + low), np.searchsorted(self.steps, first + high)


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by sorting on twice as many symbols in each round."""
    rank, width = np.unique(symbols, return_inverse=True)[1], 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-width] = rank[width:] + 1
        key = rank * (len(rank) + 1) + following
        order = np.argsort(key, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=-1) > 0) - 1
        if rank[order[-1]] == len(order) - 1:
            return order
        width *= 2


def search(index: RankIndex, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word, indexed word) one edit apart that share the last `exact` letters of the word, as two arrays of numbers."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    length = np.array([len(w) for w in words])
    starts = np.cumsum(length) - length
    word = np.arange(len(words))
    left = length.copy()  # letters still to be matched
    low, high = index.extend(DELIMITER, np.zeros(len(words), np.int64), np.full(len(words), index.size))
    touched = []  # (word, letters left, low, high) after the one edit
    while len(word):
        free = length[word] - left >= exact[word]
        w, n, lo, hi = word[free], left[free], low[free], high[free]
        more = np.repeat(np.arange(len(w)), len(index.letters))
        letter = np.tile(index.letters, len(w))
        lo2, hi2 = index.extend(letter, lo[more], hi[more])
        some = lo2 < hi2
        more, letter, lo2, hi2 = more[some], letter[some], lo2[some], hi2[some]
        touched.append((w[more], n[more], lo2, hi2))
        other = (n[more] > 0) & (letters[np.maximum(starts[w[more]] + n[more] - 1, 0)] != letter)
        touched.append((w[more][other], n[more][other] - 1, lo2[other], hi2[other]))
        touched.append((w[n > 0], n[n > 0] - 1, lo[n > 0], hi[n > 0]))
        word, left, low, high = (x[left > 0] for x in (word, left, low, high))
        low, high = index.extend(letters[starts[word] + left - 1], low, high)
        left = left - 1
        word, left, low, high = (x[low < high] for x in (word, left, low, high))
    word, left, low, high = (np.concatenate(x) for x in zip(*touched, strict=True))
    found = []
    while len(word):
        done = left == 0
        first, last = index.extend(DELIMITER, low[done], high[done])
        found.append(np.stack([word[done][first < last], index.word_of[first[first < last]]]))
        word, left, low, high = (x[~done] for x in (word, left, low, high))
        low, high = index.extend(letters[starts[word] + left - 1], low, high)
        word, left, low, high = (x[low < high] for x in (word, left - 1, low, high))
    return tuple(np.unique(np.concatenate([np.empty((2, 0), np.int64), *found], axis=1), axis=1))


def near_words(counts: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of words in `counts` (word, n), which lists each once, that are one edit apart.

    An edit inserts, deletes or replaces one code point. Every pair is there in both directions.
    """
    size = F.length("word")
    sides = []
    for backwards in (False, True):
        half = [((size + (more + (not backwards))) / 2).cast("int") for more in (-1, 0, 1)]
        # words one letter longer or shorter may share a half of another length
        shared = F.explode(F.array_distinct(F.array(*half))).alias("shared")
        letters = F.reverse("word") if backwards else F.col("word")
        sides.append(counts.select(F.lit(backwards).alias("backwards"), letters.alias("word"), "n", half[1].alias("exact"), shared))
    rows = sides[0].union(sides[1]).withColumn("half", F.expr("right(word, shared)"))
    dealt = rows.repartition("backwards", "half").sortWithinPartitions("backwards", "half")

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in complete_groups(batches, ["backwards", "half"]):
            for backwards, side in groups.groupby("backwards"):
                yield _pairs(side, bool(backwards))

    return dealt.mapInPandas(pairs, "word string, near string, near_n long")


def _pairs(rows: pd.DataFrame, backwards: bool) -> pd.DataFrame:
    """Near pairs among rows that hold, for each word searched for, all words with its exact half."""
    indexed = rows.drop_duplicates("word")
    words, n = indexed["word"].tolist(), indexed["n"].to_numpy()
    index = RankIndex(words)
    sought = rows[rows["exact"] == rows["shared"]]
    found = []
    for start in range(0, len(sought), SEARCHES):
        part = sought.iloc[start : start + SEARCHES]
        own, exact = part["word"].tolist(), part["exact"].to_numpy()
        for i, k in zip(*search(index, own, exact), strict=True):
            # pairs that share both halves come from the words read forwards
            if not backwards or not words[k].startswith(own[i][: len(own[i]) - exact[i]]):
                found.append((own[i], words[k], n[k]))
    pairs = pd.DataFrame(found, columns=["word", "near", "near_n"])
    if backwards:
        pairs["word"], pairs["near"] = pairs["word"].str[::-1], pairs["near"].str[::-1]
    return pairs


def count_words(docs: DataFrame, text_column: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): runs of Latin letters of at least `min_length` code points that occur `min_count` times or more.

    Only A-Z become lower case. Null and empty texts hold no words.
    """
    lower = F.translate(text_column, UPPER, LOWER)
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _ends(links: DataFrame) -> DataFrame:
    """(word, root): where each chain of links (word, root) ends. Every round doubles the links followed."""
    while True:
        links = written(links, "spelling")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(
    docs: DataFrame, text_column: str = "text", min_length: int = 5, min_count: int = 3, ratio: float = 2
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of `count_words`.

    `n_near` counts the words one edit away. `form` is the most frequent of
    them (of equals the first in code-point order) if it occurs at least
    `ratio` times as often as the word, else null. `root` is where following
    forms ends, the word itself if it has none. Counts rise by `ratio` (more than
    1) with every form followed, so there are no cycles.
    """
    counts = written(count_words(docs, text_column, min_length, min_count), "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    nearest = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best)
    judged = counts.join(nearest, "word", "left").withColumn("form_n", -F.col("best.minus_n"))
    accepted = F.col("form_n") >= ratio * F.col("n")
    words = written(
        judged.select(
            "word",
            F.when(accepted, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(accepted, F.col("form_n")).alias("form_n"),
        ),
        "spelling",
    )
    roots = _ends(words.where("form is not null").select("word", F.col("form").alias("root")))
    found = words.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
