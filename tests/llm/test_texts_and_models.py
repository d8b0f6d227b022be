"""Token ids, spans, counts and model scores on small made-up texts, and the accuracy of the models on held-out rows."""

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import bpe, language_id, lm_scoring, private_data, quality_model, quality_rules, url_filter

TEXTS = "doc_id long, text string"


def test_chunked_encoding_equals_encoding_at_once(spark):
    rng = random.Random(3)
    parts = ["'", "'s", "'ll", " ", "  ", "\n", "\x1c", "\x85", "abc", "été", "12", "!", "漢", "😀"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(300)))) for i in range(150)]
    rows += [(7, None), (None, "hello" * 100), (8, "a" * 1000), (8, "a" * 1000), (9, " " * 500), (10, "")]
    ranks = bpe.vocabulary()
    encoder = bpe._encoding(ranks)
    found = bpe.encode_documents(spark.createDataFrame(rows, TEXTS), ranks, chunk_chars=40, overlap_chars=12)
    got = found.select("doc_id", "ids", bpe.decode(F.col("ids"), ranks).alias("back")).collect()
    want = [(str(i), encoder.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows]
    assert sorted((str(r.doc_id), r.ids, bytes(r.back)) for r in got) == sorted(want)


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(x) <= 255 for x in found.split("."))
    if kind == "card":
        values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(v - 9 * (v > 9) for v in values) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data_spans(spark):
    # Addresses and numbers are made up for the test.
    rng = random.Random(5)
    parts = ["a", "b.c", "@", "@x.y", ".", "1", "12.3.4.5", "300.1.1.1", "+", "+49 (30) 123-4567", " ", "-", "4111 1111 1111 1111", "é", "😀", "_", "\n", "a@b.c"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(40)))) for i in range(600)] + [(900, None), (None, "x@y.z"), (901, "a" * 100_000)]
    want = {
        str(i): ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, t or "") if valid(k, m[0]))
        for i, t in rows
    }
    found = private_data.find_private_data(spark.createDataFrame(rows, TEXTS), min_contexts=10_000)
    assert {str(r.doc_id): r.s for r in found.select("doc_id", private_data.listed(F.col("spans")).alias("s")).collect()} == want


def test_words_that_disclose_an_entity(spark):
    rows = [(i, f"{word} met Zorro at x@y.zz near the {word} thing") for i, word in enumerate(["one", "two", "three", "four"])]
    rows += [(9, "the thing near a met at " * 30)]
    df = spark.createDataFrame(rows, TEXTS)
    spans = private_data.find_private_data(df).withColumnRenamed("doc_id", "id")
    texts = df.join(spans, F.col("doc_id") == F.col("id")).select("doc_id", private_data.redact(F.col("text"), F.col("spans")).alias("t"))
    found = {r.doc_id: r.t for r in texts.collect()}
    assert found[0] == "one met [term] at [email] near the one thing" and found[9] == rows[-1][1]


def test_disclosing_words_are_marked_wherever_they_stand(spark):
    # Names and addresses are made up for the test.
    gap = " and so on" * 30
    rows = [(i, f"{word} wrote to Quill@y.zz{gap} with ZORRO, zorro{gap}") for i, word in enumerate(["one", "two", "three", "four", "five"])]
    rows += [(9, "only Zorro here, not Zorros"), *((20 + i, f"text {i} and so on with wrote") for i in range(300))]
    found = {r.doc_id: r.s for r in private_data.find_private_data(spark.createDataFrame(rows, TEXTS)).select("doc_id", private_data.listed(F.col("spans")).alias("s")).collect()}
    places = lambda text: [f"email:{m.start()}:{m.end()}" for m in re.finditer("Quill@y.zz", text)] + [
        f"term:{m.start()}:{m.end()}" for m in re.finditer(r"(?i)\bzorro\b", text)]
    assert found == {i: ",".join(places(t)) for i, t in rows} and found[9] == "term:5:10"


def disclosing(rows, threshold, least):
    """The words that disclose an address, counted one by one."""
    texts = {t: set(re.findall(r"[^\W\d_]{3,}", re.sub(PATTERNS["email"], " ", t).lower())) for _, t in rows if t}
    n = len({t or "" for _, t in rows})
    found = set()
    for entity in {m[0] for t in texts for m in re.finditer(PATTERNS["email"], t)}:
        holding = [t for t in texts if entity in t.split()]
        chance = min(0.5, len(holding) / n)
        for word in {w for t in holding for w in texts[t]} if len(holding) >= least else ():
            together, total = sum(word in texts[t] for t in holding), sum(word in w for w in texts.values())
            if together >= least and math.log(together / total / chance) / -math.log(chance) >= threshold:
                found.add(word)
    return found


@pytest.mark.parametrize("common_share", [0, 0.02, 1])
def test_disclosing_words_equal_those_counted_one_by_one(spark, common_share):
    # Names and addresses are made up for the test.
    rng = random.Random(15)
    texts = []
    for i in range(400):
        who = rng.choice(["ann", "bob", "cyd", "dee", None, None])
        words = [f"w{'abcdefghij'[int(rng.paretovariate(0.5)) % 10]}{'klmnopqrst'[rng.randrange(10)]}" for _ in range(12)]
        texts.append(" ".join(words + ([f"{who}@x.yz", *rng.sample([f"{who}son", f"{who}ville", "common", "Rare"], 2)] if who else [])))
    rows = list(enumerate(texts + texts[:150] + [texts[0]] * 50 + [None, ""]))
    df = spark.createDataFrame(rows, TEXTS).select(F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    mentions = df.select("key", F.explode(F.regexp_extract_all("text", F.lit(r"\w+@x\.yz"), F.lit(0))).alias("entity"))
    different = private_data.different_texts(df.select("key", "text"))
    assert different.count() == len({t or "" for _, t in rows})
    for threshold in (0.5, 0.95):
        found = private_data.disclosing_words(different, mentions, threshold, 3, common_share)
        wanted = disclosing(rows, threshold, 3)
        assert {r.word for r in found.collect()} == wanted and {"annson", "bobville"} <= wanted


def test_private_data_of_an_empty_table_and_extra_columns(spark):
    df = spark.createDataFrame([(1, "a@b.cd", "x", 1, "y")], TEXTS + ", spans string, key int, word string")
    assert private_data.find_private_data(df.limit(0)).count() == 0
    assert [r.s for r in private_data.find_private_data(df).select(private_data.listed(F.col("spans")).alias("s")).collect()] == ["email:0:6"]


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_counts(spark):
    rng = random.Random(6)
    rows = [(i, "".join(rng.choices(["a ", "b ", "c\n", "é\t", "#$ ", "\x0b", "\n"], k=rng.randrange(90))), "xx") for i in range(200)]
    rows += [(900, None, "en"), (None, "a b c d e " * 2, None), (901, "", None)]
    df = spark.createDataFrame(rows, TEXTS + ", lang string")
    found = quality_rules.apply_quality_rules(df, quality_rules.language_references(df)).collect()
    got = {str(r.doc_id): (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found}
    assert got == {str(i): counts(t) for i, t, _ in rows} and len(found) == len(rows)
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in found)


def test_url_rules_and_models(spark):
    urls = [None, "abc", "http://", "HTTP://A.COM?x", "x://Www.Example.com/en/1#a://b", "ftp://nEt/es/é", "http://xcom/", "s://a.example.com/en/"]
    rows = list(enumerate(urls)) + [(99, urls[4])]
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert len(found) == len(rows)
    assert [found[i].host for i in range(8)] == ["", "", "", "a.com", "www.example.com", "net", "xcom", "a.example.com"]
    assert [found[i].rule for i in range(8)] == [None] * 4 + ["www.example.com/en/", "net/es/", None, "example.com/en/"]
    assert [found[i].verdict for i in (0, 4, 5, 7, 99)] == ["allow", "allow", "block", "block", "allow"]


def url_scores(rows, order=4):
    """Score of each (url, verdict) under a plain version of the two character models."""
    padded = lambda u: "\n" * order + u + "\n"
    seen = {v: [Counter() for _ in range(order + 1)] for v in ("allow", "block")}
    for url, verdict in set(rows):
        for i in range(order, len(padded(url))) if verdict else ():
            for k in range(order + 1):
                seen[verdict][k][padded(url)[i - k : i], padded(url)[i]] += 1
    totals = {v: [Counter() for _ in levels] for v, levels in seen.items()}
    for v, levels in seen.items():
        for k, level in enumerate(levels):
            for (context, _), n in level.items():
                totals[v][k][context] += n

    def chance(v, text, i):
        p = 1 / 256
        for k in range(order + 1):
            p = (seen[v][k][text[i - k : i], text[i]] + p) / (totals[v][k][text[i - k : i]] + 1)
        return p

    def score(url):
        steps = range(order, len(padded(url)))
        return sum(math.log(chance("allow", padded(url), i) / chance("block", padded(url), i)) for i in steps) / len(steps)

    return {url: score(url) for url, _ in rows}


def test_url_models_read_the_whole_url(spark):
    rng = random.Random(9)
    hosts = ["a.com", "b.com", "c.net", "d.org", "example.com"]
    rest = ["/en/x", "/es/casa", "/fr/", "?id=7", "/p?q=buy#top", "#es", ""]
    urls = ["http://" + rng.choice(hosts) + rng.choice(rest) + rng.choice(["", "1", "?x"]) for _ in range(80)]
    urls += ["http://d.org/p?q=good", "http://d.org/p?q=bad", "http://d.org/" + "long" * 5000]
    df = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, text string, score string")
    found = url_filter.judge_urls(df).collect()
    want = url_scores([(urls[r.page_id][7:], r.verdict if r.rule else None) for r in found])
    assert [r.score for r in found] == pytest.approx([want[urls[r.page_id][7:]] for r in found])
    by = {urls[r.page_id]: r.score for r in found}
    assert by[urls[80]] != by[urls[81]]
    assert url_filter.judge_urls(df.limit(0)).count() == 0


def test_loss_difference_prefers_target_texts(spark):
    rows = [("the cat sat on the mat", True), ("the cat sat", True), ("stocks fell on the news", False), ("stocks rose", False), (None, False)]
    texts = spark.createDataFrame(rows, "text string, target boolean")
    docs = spark.createDataFrame([(1, "The cat sat"), (2, "stocks fell"), (3, ""), (4, None)], TEXTS)
    scores = {r.doc_id: r.score for r in lm_scoring.loss_differences(docs, *lm_scoring.train(texts)).collect()}
    assert scores[1] > 0 > scores[2] and scores[3] == scores[4] == 0
    assert {r.score for r in lm_scoring.loss_differences(docs, *lm_scoring.train(texts.limit(0))).collect()} == {0}


def chances_of(texts, weight=5.0):
    """(known words, chance(k, before, word)) of the corpus model (k = 0) and the target model (1); None is an unknown word."""
    words, pairs = [Counter(), Counter()], [Counter(), Counter()]
    for t, target in texts:
        words[target].update(t.split())
        pairs[target].update(zip(t.split(), t.split()[1:]))
    known = {w for w, n in (words[0] + words[1]).items() if n > 1}
    kept = {p for p, n in (pairs[0] + pairs[1]).items() if n > 1}
    starts = [Counter(), Counter()]
    for k in (0, 1):
        for pair in kept:
            starts[k][pair[0]] += pairs[k][pair]
    once = [sum(n for x, n in w.items() if x not in known) for w in words]
    share = lambda k, w: ((words[k][w] if w in known else once[k]) + 0.5) / (words[k].total() + 0.5 * (len(known) + 1))

    def chance(k, before, word):
        seen = pairs[k][before, word] if (before, word) in kept else 0
        return (seen + weight * share(k, word)) / (starts[k][before] + weight)

    return known, chance


def loss_difference_of(texts):
    known, chance = chances_of(texts)
    for k in (0, 1):
        for before in [None, *sorted(known)[:9]]:
            assert sum(chance(k, before, word) for word in [None, *known]) == pytest.approx(1)

    def score(text):
        steps = list(zip([None, *text.split()], text.split()))
        return sum(math.log(chance(1, *step) / chance(0, *step)) for step in steps) / len(steps)

    return score


@pytest.mark.parametrize("common_share", [0, 1e-3, 1])
def test_every_repeated_word_and_pair_counts_however_rare(spark, common_share):
    rng = random.Random(8)
    texts = [(" ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(60)), i % 3 == 0) for i in range(90)]
    texts += [("common " * 150_000, False), ("common " * 150_000, True)]
    items, unknown = lm_scoring.train(spark.createDataFrame(texts, "text string, target boolean"))
    docs = [(i, t) for i, (t, _) in enumerate(texts[:40])] + [(7, "w1 never seen w2")]
    found = lm_scoring.loss_differences(spark.createDataFrame(docs, TEXTS), items, unknown, common_share=common_share).collect()
    score = loss_difference_of(texts)
    want = sorted((i, score(t)) for i, t in docs)
    assert [x for r in sorted(found) for x in r] == pytest.approx([x for r in want for x in r])


def test_label_chances_equal_those_of_all_labelings(monkeypatch):
    monkeypatch.setattr(language_id, "LENGTH", 3)
    rng = np.random.default_rng(2)
    sizes = np.array([1, 0, 3, 7, 8, 2, 6, 0])
    words, moves = rng.uniform(0.01, 1, (sizes.sum(), 3)), rng.uniform(0.1, 2, (3, 3))
    want = []
    for part in np.split(words, np.cumsum(sizes)[:-1]):
        total = np.zeros_like(part)
        for labels in itertools.product(range(3), repeat=len(part)):
            weight = math.prod([*(part[i, x] for i, x in enumerate(labels)), *(moves[x] for x in zip(labels, labels[1:]))])
            for i, x in enumerate(labels):
                total[i, x] += weight
        want += [row / row.sum() for row in total]
    assert language_id.chained(words, sizes, moves) == pytest.approx(np.array(want))
    single, _ = language_id.chances(words[None, :6], moves)
    assert single[0] == pytest.approx(language_id.chained(words[:6], np.array([6]), moves))


def test_languages_of_odd_texts(spark):
    rng = random.Random(4)
    words = {"en": "the house is old and this was here".split(), "de": "das haus ist alt und dies war hier".split(), "hi": "यह किताब हिन्दी में है".split()}
    rows = [(" ".join(rng.choices(words[x], k=9)), x) for x, n in (("en", 300), ("de", 300), ("hi", 12)) for _ in range(n)]
    rows += [(None, "en"), ("x", None), ("y" * 30_000, "de")]
    model = language_id.train(spark.createDataFrame(rows * 2, "text string, lang string"))
    assert model.languages == ["de", "en", "hi"]
    assert language_id.LETTERS.findall("हिन्दी ½ ²x") == ["हिन्दी", "x"]
    texts = [None, "", "½ ² 12", "Haus", "haus " * 100_000, "हिन्दी किताब", "Haus"]
    df = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], TEXTS + ", lang string")
    found = [r.f.lang for r in df.select("doc_id", language_id.language(F.col("text"), model).alias("f")).orderBy("doc_id").collect()]
    assert found == ["und"] * 3 + ["de", "de", "hi", "de"]
    assert df.limit(0).select(language_id.language(F.col("text"), model)).count() == 0
    nothing = language_id.train(spark.createDataFrame([], "text string, lang string"))
    assert nothing.predict(["Haus"]) == [("und", 0.0)]
    ends = ["a" * 12 + end for end in ("bcdefgbcd", "hijklmbcd")]
    assert set(language_id.features(ends[0])) != set(language_id.features(ends[1]))


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_language_accuracy_on_held_out_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language_id.document_languages(spark, folder).where("held_out").join(docs, "doc_id").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    model = language_id.fit(["the house is old", "das haus ist alt"] * 40, ["en", "de"] * 40)
    assert model.predict(["", "12 !", "Haus"]) [:2] == [("und", 0.0)] * 2 and model.predict(["Haus"])[0][0] == "de"


def test_quality_accuracy_on_held_out_documents(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality_model.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and sum(r.quality == r.predicted for r in rows) >= 0.95 * len(rows)
    empty = spark.createDataFrame([(1, None), (2, "")], TEXTS)
    scores = [r.s for r in empty.select(quality_model.quality_score(F.col("text"), quality_model.corpus_model(spark, folder)).alias("s")).collect()]
    assert scores[0] == scores[1] and 0 <= scores[0] <= 1
