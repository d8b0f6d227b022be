"""Property tests on generated inputs: segmented scans equal plain per-key windows, the
doubling scan equals step-by-step composition, and re-chunking never splits a group.

Examples that run Spark jobs are kept few; the generated rows lean on one hot
key, repeated times and times below zero.
"""

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.ordered import Agg, complete_groups, running, segment_of
from eventide.operators.patterns import _prefix_compose

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b"]),
        st.integers(min_value=-3_000, max_value=9_000),
        st.one_of(st.none(), st.integers(min_value=-20, max_value=20)),
    ),
    min_size=1,
    max_size=120,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, seg=st.sampled_from([1, 250, 1_000, 100_000]))
def test_running_equals_plain_windows(spark, rows, seg):
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, k string, t long, v long")
    got = running(
        df, ["k"], [F.col("t"), F.col("id")], segment_of(F.col("t"), seg),
        [Agg("n", "count"), Agg("s", "sum", F.col("v")), Agg("f", "first", F.col("v")), Agg("p", "prev", F.col("v")),
         Agg("best", "max_struct", F.struct("v", "id"))],
    )
    w = Window.partitionBy("k").orderBy("t", "id")
    frame = w.rowsBetween(Window.unboundedPreceding, 0)
    want = df.select(
        "id", F.count(F.lit(1)).over(frame).alias("n"), F.sum("v").over(frame).alias("s"), F.first("v").over(frame).alias("f"),
        F.lag("v").over(w).alias("p"), F.max(F.struct("v", "id")).over(frame).alias("best"),
    )
    cols = ["id", "n", "s", "f", "p", "best"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


@settings(max_examples=60, deadline=None)
@given(
    groups=st.lists(st.lists(st.integers(min_value=0, max_value=3), min_size=1, max_size=40), min_size=1, max_size=6),
    table=st.lists(st.lists(st.integers(min_value=0, max_value=3), min_size=4, max_size=4), min_size=4, max_size=4),
)
def test_doubling_scan_equals_stepwise_composition(groups, table):
    events = [e for g in groups for e in g]
    pos = np.array([i for g in groups for i in range(len(g))])
    funcs = np.array([table[e] for e in events])  # row i: next state for each of four states
    composed = _prefix_compose(funcs, pos)
    i = 0
    for g in groups:
        state = list(range(4))
        for e in g:
            state = [table[e][s] for s in state]
            assert list(composed[i]) == state
            i += 1


@settings(max_examples=60, deadline=None)
@given(
    sizes=st.lists(st.integers(min_value=1, max_value=9), min_size=1, max_size=12),
    cuts=st.lists(st.integers(min_value=1, max_value=15), min_size=1, max_size=10),
)
def test_complete_groups_never_split_a_group(sizes, cuts):
    keys = [k for k, n in enumerate(sizes) for _ in range(n)]
    frame = pd.DataFrame({"k": keys, "x": range(len(keys))})
    batches, start = [], 0
    for c in cuts * (len(keys) // max(sum(cuts), 1) + 1):
        if start >= len(keys):
            break
        batches.append(frame.iloc[start:start + c])
        start += c
    if start < len(keys):
        batches.append(frame.iloc[start:])
    chunks = list(complete_groups(iter(batches), ["k"]))
    assert pd.concat(chunks)["x"].tolist() == list(range(len(keys)))
    seen = [set(c["k"]) for c in chunks]
    assert all(not (a & b) for i, a in enumerate(seen) for b in seen[i + 1:])
