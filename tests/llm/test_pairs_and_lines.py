"""Near duplicates, repeated lines and benchmark items, each against a brute-force version on small made-up texts."""

import random
import re
from collections import Counter

import pytest
import xxhash

from eventide.llm import benchmark_leaks, components, line_dedup, simhash

EXTRA = "doc_id long, text string, fingerprint string, line string"


def fingerprint(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + width]) for k in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, linked):
    found = {}
    for start in sorted(ids):
        if start not in found:
            queue = [start]
            while queue:
                x = queue.pop()
                if x not in found:
                    found[x] = start
                    queue += [y for y in ids if y not in found and linked(x, y)]
    return found


def test_near_duplicate_groups(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=300)
        for _ in range(8):
            copy = base[:]
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(300)] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += ["", None, " \n", "One", "one", "É É"]
    rows = [(i * 3, t, "x", "y") for i, t in enumerate(texts)]
    marks = {i: fingerprint(t) for i, t, *_ in rows}
    wanted = smallest_reachable(list(marks), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 3)
    df = spark.createDataFrame(rows + rows[:2], EXTRA)
    got = [(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicate_groups(df).collect()]
    assert sorted(got) == sorted((i, marks[i], wanted[i]) for i, *_ in rows + rows[:2])
    assert simhash.near_duplicate_groups(df.limit(0)).count() == 0


def test_connected_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found if r.component != r.node} == {i: 0 for i in range(1, 41)} | {101: 100}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_repeated_lines(spark):
    rng = random.Random(4)
    rows = []
    for i in range(150):
        words = rng.choice([["a"] * 9, list("abcdefghi"), list("abcabcabc")])[: rng.choice([1, 3, 7, 8, 9, 9])]
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            place = rng.randrange(len(words))
            words[place : place + rng.randrange(2)] = [rng.choice("abcxyz")]
        rows.append((i, " ".join(words) + rng.choice(["", " ", "\n\nend"]), "x", "y"))
    rows += [(900, "", "x", "y"), (901, None, None, None), rows[3]]
    seen, wanted = [], {}
    for i, text, *_ in sorted(set(rows)):
        kept = []
        for line in (text or "").split("\n"):
            w = line.split()
            again = any(w == s or min(len(w), len(s)) >= 8 and distance(w, s) <= 1 for s in seen)
            if not w or not again:
                kept.append(line)
            if w:
                seen.append(w)
        wanted[i] = text and "\n".join(kept)
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, EXTRA).repartition(4))
    assert got.columns == ["doc_id", "text", "fingerprint", "line", "dropped_lines"]
    assert sorted((r.doc_id, str(r.text)) for r in got.collect()) == sorted((r[0], str(wanted[r[0]])) for r in rows)


def test_short_lines_repeat_whatever_their_punctuation(spark):
    lines = ["Heti eror anesti.", "Heti, eror  anesti", '"Heti eror anesti!"', "Heti eror", "costs 1.5", "costs 15", "costs .5", "costs 5", "costs -5", "...", "?"]
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    dropped = {r.doc_id for r in line_dedup.drop_repeated_lines(df).where("dropped_lines > 0").collect()}
    assert dropped == {1, 2}


def similar(a, b):
    shingles = lambda w: Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
    x, y = shingles(a), shingles(b)
    return (x & y).total() / max(1, (x | y).total()) >= 0.8


@pytest.mark.parametrize("length", [30, 70])
def test_benchmark_items_in_documents(spark, length):
    rng = random.Random(length)
    words = [f"w{i}" for i in range(50)]
    items = [(i, rng.choices(words, k=length + i)) for i in range(8)]
    docs = []
    for i in range(120):
        copy = list(rng.choice(items)[1])
        for _ in range(rng.randrange(4)):
            place = rng.randrange(len(copy))
            copy[place : place + rng.randrange(2)] = [rng.choice(words)]
        docs.append((i, rng.choices(words, k=9) + copy + rng.choices(words, k=9)))
    windows = lambda d, n: (d[k : k + n] for k in range(len(d) - n + 1))
    wanted = {(d, i) for d, text in docs for i, item in items if any(similar(w, item) for w in windows(text, len(item)))}
    rows = [(d, ", ".join(t).upper(), "x", "y") for d, t in docs] + [(500, None, None, None), (501, "", "", "")]
    known = [(i, " ".join(t)) for i, t in items] + [(90, None), (91, "w1 w2")]
    df, bench = spark.createDataFrame(rows + rows[:1], EXTRA), spark.createDataFrame(known, "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(df, bench).collect()]
    assert len(found) == len(set(found)) and set(found) == wanted and len(wanted) > 20
    assert benchmark_leaks.find_leaks(df, bench.limit(0)).count() == 0


def test_shortened_benchmark_items_are_all_found(spark):
    rng = random.Random(12)
    items = [(i, [f"w{rng.randrange(3000)}" for _ in range(rng.choice([60, 150]))]) for i in range(300)]
    docs = [(10 * i + cut, item[:-cut] + [f"x{rng.randrange(3000)}" for _ in range(cut)]) for i, item in items for cut in range(1, 7)]
    wanted = {(d, d // 10) for d, text in docs if similar(text, items[d // 10][1])}
    df, bench = (spark.createDataFrame([(i, " ".join(t)) for i, t in x], f"{c} long, text string") for x, c in ((docs, "doc_id"), (items, "item_id")))
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(df, bench).collect()}
    assert found == wanted and len(wanted) > 1000


def test_benchmark_items_without_an_id_are_reported(spark):
    text = "one two three four five six seven"
    df = spark.createDataFrame([(1, f"so {text} so"), (2, "nothing of it")], "doc_id long, text string")
    bench = spark.createDataFrame([(None, text)], "item_id long, text string")
    assert [tuple(r) for r in benchmark_leaks.find_leaks(df, bench).collect()] == [(1, None, 1.0, 1)]


def test_blocks_find_every_pair_within_the_distance(spark):
    rng = random.Random(12)
    prints = [rng.getrandbits(64) for _ in range(20)]
    near = [p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(12, 19))) for p in prints for _ in range(30)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    items = spark.createDataFrame([(9, i, signed(p)) for i, p in enumerate(prints)], "length int, item long, fingerprint long")
    windows = spark.createDataFrame([(9, i, signed(p)) for i, p in enumerate(near)], "length int, window long, fingerprint long")
    found = {(r.window, r.item) for r in benchmark_leaks.pairs_within(windows, items, 15).collect()}
    assert found == {(i, k) for i, p in enumerate(near) for k, q in enumerate(prints) if (p ^ q).bit_count() <= 15}


def test_shortened_and_changed_items_are_found(spark):
    rng = random.Random(13)
    items = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(rng.randrange(30, 90)))) for i in range(60)]
    docs = []
    for i, text in items:
        words, more = text.split(), [f"x{rng.randrange(3000)}" for _ in range(40)]
        changed = words[:]
        changed[len(words) // 2] = "other"
        docs += [(3 * i, " ".join(more + words[:-2] + more)), (3 * i + 1, " ".join(more + changed if len(words) > 50 else words)), (3 * i + 2, " ".join(more))]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(3 * i + k, i) for i, _ in items for k in (0, 1)}
    assert benchmark_leaks.find_leaks(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).count() == 0
