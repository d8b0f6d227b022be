"""The segmented, vectorised state machine equals stepping each key's rows one by one."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.ordered import segment_of
from eventide.operators.patterns import StateMachine, run_state_machine

# A made-up four-state machine with a default, a self-loop and several alerting steps.
MACHINE = StateMachine(
    states=["idle", "warm", "hot", "locked"],
    start="idle",
    transitions={
        "idle": {"a": "warm", "b": "idle"},
        "warm": {"a": "hot", "b": "idle", "c": "locked"},
        "hot": {"a": "hot", "c": "locked"},
        "locked": {"b": "idle"},
    },
    default="idle",
    alerts=[("hot", "a"), ("warm", "c"), ("locked", "a")],
)


@pytest.mark.parametrize("seg_ms", [7, 50, 100_000])
def test_segmented_machine_matches_row_by_row(spark, seg_ms):
    rng = random.Random(seg_ms)
    rows = []
    for i in range(1500):
        key = "hot" if rng.random() < 0.5 else f"k{rng.randrange(10)}"
        rows.append((key, i, rng.randrange(0, 400), rng.choice(["a", "a", "a", "b", "c", "x", None])))
    df = spark.createDataFrame(rows, "k string, id long, t long, ev string")
    got = sorted(
        r.id for r in run_state_machine(
            df, MACHINE, "k", ["t", "id"], segment_of(F.col("t"), seg_ms), "ev", ["k", "id"], "k string, id long"
        ).collect()
    )
    want = []
    for key in {r[0] for r in rows}:
        state = MACHINE.start
        for _, i, _, ev in sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[1])):
            state, alert = MACHINE.step(state, ev)
            if alert:
                want.append(i)
    assert got == sorted(want)
