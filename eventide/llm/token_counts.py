"""Token counts of texts under a word-level BPE vocabulary, without building the tokens.

Most pre-tokens of a text are whole words that the vocabulary holds as one
token. Which strings those are is settled once, by running the merges on every
vocabulary string: a string that ends as one token always counts one. Only the
other pre-tokens are merged, and a worker remembers the counts of recent words.

White space separates words and never belongs to a token in such a vocabulary,
so a text has as many tokens as its words have one by one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.sources.tables import read_table

#: Words whose counts a Python worker remembers, and the length up to which it does.
KNOWN_WORDS, KNOWN_BYTES = 200_000, 64
#: Bytes of a text that are split into words at once.
SLICE_BYTES = 1 << 20
SPACE = re.compile(rb"[ \t-\r]")


def vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Content of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def whole_tokens(definition: str) -> frozenset[str]:
    """The pre-tokens that the merges of a tokenizer turn into a single token."""
    tokenizer = Tokenizer.from_str(definition)
    if tokenizer.encode("a b\n", add_special_tokens=False).tokens != [
        t for part in "ab" for t in tokenizer.encode(part, add_special_tokens=False).tokens
    ]:
        raise ValueError("white space is part of this vocabulary's tokens, so words cannot be counted one by one")
    end = tokenizer.model.end_of_word_suffix or ""
    words = (token.removesuffix(end) for token in tokenizer.get_vocab(with_added_tokens=False) if token.endswith(end))
    return frozenset(word for word in words if word and len(tokenizer.model.tokenize(word)) == 1)


@lru_cache(maxsize=2)
def _counter(definition: str, whole: frozenset[str]) -> Callable[[bytes], int]:
    """A function that counts the tokens of one word (the characters between white space)."""
    tokenizer = Tokenizer.from_str(definition)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def count(word: bytes) -> int:
        text = word.decode()
        if any(s in text for s in special):
            return len(tokenizer.encode(text, add_special_tokens=False).ids)
        parts = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))
        return sum(1 if part in whole else len(tokenizer.model.tokenize(part)) for part, _ in parts)

    remembered = lru_cache(maxsize=KNOWN_WORDS)(count)
    return lambda word: remembered(word) if len(word) <= KNOWN_BYTES else count(word)


def _slices(text: bytes) -> Iterator[bytes]:
    """`text` in parts of about SLICE_BYTES, cut at white space."""
    start = 0
    while start < len(text):
        space = SPACE.search(text, start + SLICE_BYTES)
        end = space.start() if space else len(text)
        yield text[start:end]
        start = end


def count_tokens(text: Column, definition: str) -> Column:
    """Number of tokens (bigint) of a string column; null and empty texts have none.

    No begin, end or padding tokens are added. A special token's string inside
    a text counts as that token.
    """
    whole = whole_tokens(definition)

    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = _counter(definition, whole)
        for texts in batches:
            whole_texts = ((t.as_py() or "").encode() for t in texts)
            yield pa.array([sum(sum(map(count, part.split())) for part in _slices(t)) for t in whole_texts], pa.int64())

    return of(text)


def with_token_counts(
    docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text", limit: int = 2048
) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of `docs`, repeated ones and null ids included.

    `over_limit` says whether the text has more than `limit` tokens.
    """
    counted = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(F.col(text_column), definition).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 2,048 tokens."""
    return with_token_counts(read_table(spark, data_dir, "documents"), vocabulary())
