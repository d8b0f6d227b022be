"""Subtree totals and the prefix trie against plain recursion on small made-up trees and chats."""

import hashlib
import random
from collections import defaultdict

import pytest

from eventide.llm import conversation_trie
from eventide.llm.trees import subtree_totals


def totals(parents, values):
    sums = dict(values)
    for node in sorted(parents, reverse=True):  # children have larger numbers than their parents
        if parents[node] is not None:
            sums[parents[node]] += sums[node]
    return sums


@pytest.mark.parametrize("reach", [1, 2, 5, 10**9])
def test_totals_of_random_trees(spark, reach):
    """Trees from a single chain (reach 1) to a bush."""
    rng = random.Random(reach)
    parents = {0: None, 1: None} | {i: rng.randrange(max(0, i - reach), i) for i in range(2, 150)}
    depth = {}
    for node, parent in parents.items():
        depth[node] = 0 if parent is None else depth[parent] + 1
    values = {node: rng.randrange(9) for node in parents}
    rows = [(node, parent, depth[node], values[node]) for node, parent in parents.items()]
    found = subtree_totals(spark.createDataFrame(rows, "node long, parent long, depth int, v long"), ["v"]).collect()
    assert sorted(map(tuple, found)) == sorted(totals(parents, values).items())


def trie(turns, conversations=()):
    rows = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            rows[conv].append((turn is not None, turn or 0, role or "", text or ""))
    chats = {c: [t[2:] for t in sorted(rows[c])] for c in {*rows, *conversations}}
    members = defaultdict(list)
    for conv, chat in sorted(chats.items()):
        for d in range(len(chat) + 1):
            members[tuple(chat[:d])].append(conv)
    found = []
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(len(x) > len(m) and x[: len(m)] == m for x in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        ends = ",".join(str(c) for c in convs if len(chats[c]) == len(node))
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children), len(leaves), saved, digest))
    return sorted(found, key=str)


def test_trie_equals_plain_prefixes(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SEGMENT_TURNS", 3)
    # Chats are made up for the test.
    rng = random.Random(7)
    turns = [(c, t, rng.choice(["user", None]), rng.choice(["hi", "é😀", "", None])) for c in range(60) for t in range(rng.randrange(6))]
    turns += [(500, t, "user", f"step {t // 30}") for t in range(40)]
    turns += [(600 + c, t, "user", "same") for c in range(70) for t in range(2)]
    turns += [(700, None, "user", "first"), (700, -5, "user", "hi"), (701, 8, "user", "hi"), (None, 1, "user", "nobody's"), (702, 1, "u", "x"), (702, 1, "u", "x")]
    rng.shuffle(turns)
    columns = "conv_id long, turn long, role string, text string"
    others = [900, 901, 500]
    docs = spark.createDataFrame([(*t, 1) for t in turns], columns + ", depth int")
    found = conversation_trie.prefix_trie(docs, spark.createDataFrame([(c,) for c in others], "conv_id long")).collect()
    assert sorted(map(tuple, found), key=str) == trie(turns, others)
    assert conversation_trie.prefix_trie(docs.limit(0)).collect() == []
