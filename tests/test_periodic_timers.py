"""Periodic timers split by event-time segments equal a plain sequential walk per key."""

import random

import pytest

from eventide.operators.timers import periodic_counts


def walk(times, period):
    """The sequential definition: a row arms a timer when none is armed; the timer reports rows <= it."""
    times = sorted(times)
    out, armed = [], None
    for t in times:
        if armed is not None and t > armed:
            out.append((armed, sum(1 for x in times if x <= armed)))
            armed = None
        if armed is None:
            armed = t + period
    if armed is not None:
        out.append((armed, sum(1 for x in times if x <= armed)))
    return out


def _rows(seed, n=900):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.5 else f"k{rng.randrange(8)}"
        # bursts, long gaps, repeated times and times before the epoch
        base = rng.choice([-40_000, 0, 5_000, 61_000, 250_000])
        t = base + rng.choice([0, 0, 1, 9_999, 10_000, 10_001]) + rng.randrange(0, 30_000)
        rows.append((i, key, t))
        if rng.random() < 0.05:
            rows.append((i, key, t))  # a redelivered copy counts again
    return rows


@pytest.mark.parametrize("segment", [10_000, 10_001, 25_000, 60_000, 1_000_000])
def test_segmented_timers_match_sequential_walk(spark, segment):
    rows = _rows(seed=segment)
    df = spark.createDataFrame(rows, "id long, k string, t long")
    got = sorted(tuple(r) for r in periodic_counts(df, "k", "t", "id", 10_000, segment=segment).collect())
    want = sorted((k, t, c) for k in {r[1] for r in rows} for t, c in walk([r[2] for r in rows if r[1] == k], 10_000))
    assert got == want


def test_segment_shorter_than_period_is_widened(spark):
    rows = [(1, "a", 0), (2, "a", 9_000), (3, "a", 10_000), (4, "a", 10_001), (5, "a", 30_000)]
    df = spark.createDataFrame(rows, "id long, k string, t long")
    got = sorted(tuple(r) for r in periodic_counts(df, "k", "t", "id", 10_000, segment=1_000).collect())
    assert got == [("a", 10_000, 3), ("a", 20_001, 4), ("a", 40_000, 5)]
