"""The segmented scans equal plain per-key windows, also with a hot key and tiny segments."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators import ordered
from eventide.operators.ordered import Agg, cut_busy_keys, running, segment_of
from eventide.plans import clicks
from tables import at, write_tables


def _rows(n=600, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randrange(12)}"
        t = rng.randrange(-5_000, 60_000)
        val = None if rng.random() < 0.1 else rng.randrange(-50, 50)
        rows.append((i, key, t, val))
    return rows


@pytest.mark.parametrize("busy_only", [False, True])
def test_running_matches_plain_windows(spark, monkeypatch, busy_only):
    df = spark.createDataFrame(_rows(), "id long, k string, t long, v long")
    seg = segment_of(F.col("t"), 1_000)
    if busy_only:
        monkeypatch.setattr(ordered, "BUSY_ROWS", 100)
        df, seg = cut_busy_keys(df, ["k"], seg, df), "segment"
        assert [r.k for r in df.where("segment is not null").select("k").distinct().collect()] == ["hot"]
    got = running(
        df, ["k"], [F.col("t"), F.col("id")], seg,
        [Agg("n", "count"), Agg("s", "sum", F.col("v")), Agg("mx", "max", F.col("v")), Agg("mn", "min", F.col("v")),
         Agg("f", "first", F.col("v")), Agg("best", "min_struct", F.struct("v", "id")), Agg("pv", "prev", F.col("v")),
         Agg("pid", "prev", F.col("id"))],
    )
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select(
        "id", F.count(F.lit(1)).over(w).alias("n"), F.sum("v").over(w).alias("s"), F.max("v").over(w).alias("mx"),
        F.min("v").over(w).alias("mn"), F.first("v").over(w).alias("f"), F.min(F.struct("v", "id")).over(w).alias("best"),
        F.lag("v").over(Window.partitionBy("k").orderBy("t", "id")).alias("pv"),
        F.lag("id").over(Window.partitionBy("k").orderBy("t", "id")).alias("pid"),
    )
    cols = ["id", "n", "s", "mx", "mn", "f", "best", "pv", "pid"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_only_the_largest_keys_are_cut(spark, monkeypatch):
    monkeypatch.setattr(ordered, "BUSY_ROWS", 1)
    monkeypatch.setattr(ordered, "MOST_CUT", 2)
    df = spark.createDataFrame([(k, t) for k, n in [("a", 1), ("b", 3), ("c", 3), ("d", 3), ("e", 4)] for t in range(n)], "k string, t long")
    cut = cut_busy_keys(df, ["k"], F.col("t"), df)
    assert cut.count() == 14 and {r.k for r in cut.where("segment is not null").collect()} == {"b", "e"}


@pytest.mark.parametrize("busy_rows", [20, 10_000])
def test_user_profile_counts_copies_and_moves_clicks_twice(spark, monkeypatch, capsys, busy_rows):
    monkeypatch.setattr(ordered, "BUSY_ROWS", busy_rows)
    rng = random.Random(9)
    rows = [(i, rng.choice(["hot", "hot", "a", "A", "", None]), rng.choice(["./home", "", None, "./pay"]), rng.choice([None, 20_000 * rng.randrange(40)]), at(0)) for i in range(150)]
    rows += rows[::4] + rows[::8]
    want, users = [], {}
    for i, user, url, ts, _ in sorted((r for r in rows if r[1] is not None and r[3] is not None), key=lambda r: (r[3], r[0])):
        past = users.setdefault(user, [])
        last = past[-1] if past else (None, None)
        past.append((url, ts))
        want.append((i, user, *last, len(past) - 1, sum(u == url for u, _ in past), past[0][0], ts, len(past)))
    got = clicks.running_user_profile(spark, write_tables(spark, {"click_events": rows}))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    capsys.readouterr()
    got.explain()
    assert "hashpartitioning(click_id" not in capsys.readouterr().out
