"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint has 64 bits, so two that differ in at most `max_bits` bits differ
in at most one bit of some segment when the bits are cut into `max_bits // 2 + 1`
segments. Each segment is indexed once for each of its bits with that bit left
out (a one-wildcard signature). Fingerprints within the distance share at least
one signature; those that share one are compared in full.

Copies have equal fingerprints and are one entry of the index, however many
there are. Among the fingerprints of one signature, only links that join new
members to a group are kept, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventide.llm.components import connected_components
from eventide.llm.tables import written
from eventide.operators.ordered import complete_groups
from eventide.sources.tables import read_table

BITS = 64
SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of `text`: bit b is 1 if it is set in over half of the shingle hashes.

    Letters A-Z are folded to lower case, words are split at ASCII white space
    and shingles count as often as they occur. A text with fewer words than a
    shingle is one shingle; without words the fingerprint is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a string column as a BIGINT holding the 64 bits; a null text counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        marks = (simhash((t.as_py() or "").encode(), shingle_words) for t in texts)
        return pa.array(np.fromiter(marks, np.uint64, len(texts)).view(np.int64))

    return of(text)


def link_fingerprints(prints: DataFrame, column: str = "fingerprint", max_bits: int = 3) -> DataFrame:
    """(fingerprint, component): the smallest fingerprint reachable in steps of at most `max_bits` bits.

    Lists each distinct fingerprint that is linked to another one; nulls are ignored.
    """
    segments = max_bits // 2 + 1
    width = -(-BITS // segments)
    keys = []
    for bit in range(BITS):
        first = bit // width * width
        mask = sum(1 << b for b in range(first, min(first + width, BITS)) if b != bit)
        kept = F.col("fp").bitwiseAND(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask))
        keys.append(F.struct(F.lit(bit).cast("byte").alias("bit"), kept.alias("rest")))
    distinct = prints.select(F.col(column).alias("fp")).where("fp is not null").distinct()
    variants = distinct.select("fp", F.inline(F.array(*keys)))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in complete_groups(batches, ["bit", "rest"]):
            yield pd.DataFrame(_links_within(rows, max_bits), columns=["a", "b"])

    shared = variants.repartition("bit", "rest").sortWithinPartitions("bit", "rest")
    found = shared.mapInPandas(links, "a long, b long").distinct()
    return connected_components(found).withColumnsRenamed({"node": "fingerprint"})


def _links_within(rows: pd.DataFrame, max_bits: int) -> np.ndarray:
    """Links that connect, within each signature, the fingerprints near each other; rows are sorted by signature."""
    bit, rest = rows["bit"].to_numpy(), rows["rest"].to_numpy()
    fps = rows["fp"].to_numpy().view(np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], (bit[1:] != bit[:-1]) | (rest[1:] != rest[:-1])]))
    sizes = np.diff(np.append(starts, len(fps)))
    two = starts[sizes == 2]
    near = np.bitwise_count(fps[two] ^ fps[two + 1]) <= max_bits
    found = [np.stack([fps[two][near], fps[two + 1][near]], axis=1)]
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
        found += _grown(fps[start : start + size], max_bits)
    return np.concatenate(found).view(np.int64)


def _grown(left: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links from the first member of each group to its other members, found by growing the group step by step."""
    found = []
    while len(left):
        first, left = left[0], left[1:]
        queue = [first]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= max_bits
            if near.any():
                new, left = left[near], left[~near]
                queue.extend(new)
                found.append(np.stack([np.full(len(new), first), new], axis=1))
    return found


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs`.

    component_id is the smallest id reachable over links between fingerprints
    that differ in at most `max_bits` bits. Texts without words, and null texts,
    have fingerprint 0 and are linked like any other. Rows with a null id get
    the component of their fingerprint; repeated rows stay repeated.
    """
    marked = docs.select(
        F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column), shingle_words).alias("fingerprint")
    )
    marked = written(marked, "simhash")
    first = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    linked = link_fingerprints(first, max_bits=max_bits)
    known = first.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = written(known.join(smallest, "component").select("fingerprint", "component_id"), "simhash")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
