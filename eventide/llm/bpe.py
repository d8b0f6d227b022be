"""Byte-level BPE: texts to token ids and back, with the ranks of an existing vocabulary file.

Long texts are cut into overlapping chunks, which are pre-tokenised in parallel.
A chunk's pre-tokens and those of the next chunk differ at first, as the next
one may start inside a word, and soon have a boundary in common. The text is cut
there, so that every piece starts and ends where the whole text's pre-tokens do
and can be encoded on its own.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import written
from eventide.sources.tables import read_table

#: How the vocabulary splits text before merging: contractions, words, numbers, symbols, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Rows that a Python worker encodes at once.
BATCH_ROWS = 1_000
#: Characters at the end of a chunk where a pre-token may still depend on what follows.
LOOKAHEAD = 3


def vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """Content of a rank file (base64 token and rank per line); the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def encode(text: Column, ranks: bytes) -> Column:
    """Token ids (array<int>) of a string column; a null text has none. Special tokens are ordinary text."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoding(ranks)
        for texts in batches:
            found = [np.array(encoder.encode_ordinary(t.as_py() or ""), np.int32) for t in texts]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *found]))

    return ids(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that token ids stand for, joined; null ids give no bytes."""

    @F.arrow_udf("binary")
    def content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoding(ranks)
        for lists in batches:
            yield pa.array([encoder.decode_bytes(x.as_py() or []) for x in lists], pa.binary())

    return content(ids)


def _chunks(text: str, size: int, overlap: int) -> list[dict]:
    """Slices of `size` and `overlap` more characters, each with the first common boundary after a word in its overlap.

    `cut` is that boundary's place after `size`, or None if the overlap has none.
    """
    split = regex.compile(SPLIT)
    found = []
    for first in range(0, len(text), size):
        part = text[first : first + size + overlap]
        last = len(part) if first + len(part) == len(text) else len(part) - LOOKAHEAD
        own = {m.start() for m in split.finditer(part)}
        following = (size + m.start() for m in split.finditer(part[size:]) if m.start())
        # white space at the end of a piece would be split in another way than before a word
        cut = next((x - size for x in following if x in own and x < last and not part[x - 1].isspace()), None)
        found.append({"content": part, "cut": cut})
    return found


def pieces(docs: DataFrame, row: str, text: str, size: int, overlap: int) -> DataFrame:
    """(row, piece, content): texts cut where pre-tokens end, in pieces of about `size` characters.

    A piece without any boundary in its overlap goes on into the next chunk.
    """

    @F.arrow_udf("array<struct<content: string, cut: int>>")
    def cut_up(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("content", pa.string()), ("cut", pa.int32())]))
        return pa.array([_chunks(t.as_py() or "", size, overlap) for t in texts], kind)

    chunks = written(docs.select(row, F.posexplode(cut_up(F.col(text))).alias("chunk", "part")), "bpe")
    in_order = Window.partitionBy(row).orderBy("chunk")
    places = (
        chunks.select(row, "chunk", F.lag("part.cut").over(in_order).alias("start"))
        .withColumn("piece", F.count("start").over(in_order))
        .withColumn("start", F.coalesce("start", F.lit(0)))
    )
    end = F.coalesce("part.cut", F.lit(0)) + size
    own = F.substring(F.col("part.content"), F.col("start") + 1, end - F.col("start"))
    return (
        chunks.join(places, [row, "chunk"])
        .groupBy(row, "piece")
        .agg(F.sort_array(F.collect_list(F.struct("chunk", own.alias("own")))).alias("parts"))
        .select(row, "piece", F.array_join("parts.own", "").alias("content"))
    )


def encode_documents(
    docs: DataFrame,
    ranks: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_chars: int = 65_536,
    overlap_chars: int = 1_024,
) -> DataFrame:
    """(doc_id, ids) for every row of `docs`: the token ids of its whole text.

    A text of one chunk is encoded where it is read; chunks of longer texts are
    spread over all tasks. Null and empty texts have no ids; repeated rows and
    rows with a null id are encoded like any other.
    """
    # Tokens take several times the memory of their text, so fewer rows go to Python at once.
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short_ids = texts.where(~long).select("doc_id", encode(F.col("text"), ranks).alias("ids"))
    rows = texts.where(long).withColumn("row", F.struct("doc_id", F.monotonically_increasing_id().alias("n")))
    encoded = pieces(rows, "row", "text", chunk_chars, overlap_chars).select(
        "row", "piece", encode(F.col("content"), ranks).alias("ids")
    )
    in_order = F.sort_array(F.collect_list(F.struct("piece", "ids")))
    long_ids = encoded.groupBy("row").agg(F.flatten(in_order["ids"]).alias("ids")).select("row.doc_id", "ids")
    return short_ids.union(long_ids)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the bytes decoded from them."""
    ranks = vocabulary()
    encoded = encode_documents(read_table(spark, data_dir, "documents"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )
