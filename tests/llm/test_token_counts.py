"""Token counts against the tokenizer library, on made-up texts full of odd characters."""

import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm import token_counts

PARTS = [
    "'s", "'", " ", "\n", "\x1c", "\x85", "\xa0", " ", "́", "e", "É", "ΑΣ", "İ", "ß", "The", "cat", "12", "½", "漢", "😀", "\x00", "!?", "_",
    "<|endoftext|>", "<|endof", "<|startoftext|>", "<|ENDOFTEXT|>",
]


def test_counts_equal_the_tokenizers(spark):
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices(PARTS, k=rng.randrange(40)))) for i in range(3000)]
    rows += [(7, None), (None, "twice"), (8, "a" * 100_000), (8, "a" * 100_000), (9, "One more word. " * 100_000), (10, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_tokens", F.lit("other"))
    definition = token_counts.vocabulary()
    library = Tokenizer.from_str(definition)
    found = token_counts.with_token_counts(docs, definition, limit=20).collect()
    want = []
    for i, text in rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        want.append((str(i), len((text or "").encode()), n, n > 20))
    assert sorted((str(r.doc_id), *r[1:]) for r in found) == sorted(want)
    assert token_counts.with_token_counts(docs.limit(0), definition).collect() == []


def test_words_that_are_one_token():
    definition = token_counts.vocabulary()
    whole = token_counts.whole_tokens(definition)
    library = Tokenizer.from_str(definition)
    assert {"the", "!", "house"} <= whole and "qzxv" not in whole
    assert all(len(library.encode(word, add_special_tokens=False).ids) == 1 for word in sorted(whole)[::50] if word.isascii())


def test_long_texts_are_cut_at_white_space(monkeypatch):
    monkeypatch.setattr(token_counts, "SLICE_BYTES", 5)
    text = b"one  two\tthree four_five " * 3 + b"x" * 40
    parts = list(token_counts._slices(text))
    assert b"".join(parts) == text and [w for p in parts for w in p.split()] == text.split()
