"""Spelling variants against a plain comparison of all pairs of made-up words."""

import random
import re
from collections import Counter

from eventide.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def variants(texts, min_length=5, min_count=3, ratio=2):
    runs = Counter(w for t in texts for w in re.findall(spelling.LETTERS, (t or "").translate(str.maketrans(spelling.UPPER, spelling.LOWER))))
    n = {w: k for w, k in runs.items() if len(w) >= min_length and k >= min_count}
    near = {w: [v for v in n if one_edit_apart(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n)


def order(rows):
    return sorted(tuple(r) for r in rows)


def test_variants_equal_all_pairs(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abÀé", k=rng.randrange(3, 9))) for _ in range(400)] + ["a" * k for k in range(4, 12)] + ["x" * 300, "x" * 301]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=200)) for _ in range(40)]
    texts += [" ".join(words), " ".join(words), "WORDS-words_Words wordsß ×÷×÷× ×÷×÷× ×÷×÷×÷", " ".join(words), None, "", "12 ! 漢字"]
    texts += ["mnopq " * 3 + "mnopr " * 7 + "mnosr " * 15 + "mntsr " * 31]  # each one edit from the next only
    docs = spark.createDataFrame([(t, "n") for t in texts], "text string, n string")
    want = variants(texts)
    assert len(want) > 200 and any(w[1] and w[2] != w[1] for w in want)
    assert order(spelling.spelling_variants(docs).collect()) == want


def test_many_words_with_one_half_in_common(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SEARCHES", 50)
    rng = random.Random(9)
    words = sorted({"".join(rng.choices("abcd", k=4)) + "ation" for _ in range(300)})
    texts = [" ".join(words)] * 3 + [" ".join(words[:40])] * 5
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert order(spelling.spelling_variants(docs).collect()) == variants(texts)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
