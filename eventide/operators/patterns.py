"""Sequence patterns per key in event order: consecutive runs, followed-by with a
deadline (and its timeouts), and finite state machines."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ordered import complete_groups, group_layout
from eventide.operators.running import lookback


def consecutive(
    df: DataFrame, key: str, order: Sequence[str], seg: Column, predicate: Column, n: int, carry: Sequence[str]
) -> DataFrame:
    """Matches of `n` adjacent rows of a key that all satisfy `predicate` (overlapping).

    One row per match, anchored at its last row, with columns `<c>_<j>` for
    j = 1..n (1 = first row of the match) for every column c in `carry`.
    Rows are not filtered before the look-back: any other row breaks a run.
    """
    flagged = df.withColumn("_p", F.coalesce(predicate, F.lit(False)))

    def build(d, w):
        out = d
        for j in range(n):
            lag = n - 1 - j
            for c in list(carry) + ["_p"]:
                expr = F.col(c) if lag == 0 else F.lag(c, lag).over(w)
                out = out.withColumn(f"{c}_{j + 1}", expr)
        return out

    matched = lookback(flagged, [key], order, seg, n - 1, build)
    cond = F.lit(True)
    for j in range(1, n + 1):
        cond = cond & F.coalesce(F.col(f"_p_{j}"), F.lit(False))
    return matched.where(cond)


def next_match(
    df: DataFrame, key: str, order: Sequence[str], is_start: Column, is_end: Column, end_cols: Sequence[str]
) -> DataFrame:
    """For each start row, the first end row after it in `order` (other rows skipped).

    Uses a descending frame (current row excluded) with last(..., ignorenulls),
    which is linear, rather than an unbounded-following frame. Adds `_next`
    (a struct of `end_cols`, null when none) to start rows only.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    end_struct = F.when(is_end, F.struct(*[F.col(c) for c in end_cols]))
    return df.withColumn("_next", F.last(end_struct, ignorenulls=True).over(w)).where(is_start)


class StateMachine:
    """A finite state machine over string events.

    `transitions[state][event] = next_state`; events missing from a state's
    table go to `default` (or stay when None). `alert` is a set of
    (state, event) pairs that raise an alert when taken.
    """

    def __init__(self, states, start, transitions, default=None, alerts=()):
        self.states = list(states)
        self.index = {s: i for i, s in enumerate(self.states)}
        self.start = start
        self.transitions = transitions
        self.default = default
        self.alerts = set(alerts)

    def step(self, state, event):
        table = self.transitions.get(state, {})
        if event in table:
            return table[event], (state, event) in self.alerts
        nxt = self.default if self.default is not None else state
        return nxt, (state, event) in self.alerts


def _row_functions(machine: StateMachine, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the transition as an array (next state index for every state) and its alert flags."""
    codes, uniq = pd.factorize(pd.Series(events, dtype=object), use_na_sentinel=False)
    n_states = len(machine.states)
    nxt = np.empty((len(uniq), n_states), dtype=np.int32)
    alert = np.zeros((len(uniq), n_states), dtype=bool)
    for e, ev in enumerate(uniq):
        ev = None if (ev is None or (isinstance(ev, float) and np.isnan(ev))) else ev
        for i, st in enumerate(machine.states):
            to, hit = machine.step(st, ev)
            nxt[e, i], alert[e, i] = machine.index[to], hit
    return nxt[codes], alert[codes]


def _prefix_compose(funcs: np.ndarray, pos: np.ndarray) -> np.ndarray:
    """Inclusive composition of each group's row functions up to each row (doubling scan).

    `funcs[i, s]` is the state after row i from state s; `pos` is the row's
    position in its group. Row i of the result maps a group's entry state to
    the state after row i.
    """
    out = funcs.copy()
    d, longest = 1, int(pos.max()) + 1 if len(pos) else 0
    while d < longest:
        idx = np.flatnonzero(pos >= d)
        step = out.copy()
        step[idx] = np.take_along_axis(out[idx], out[idx - d], axis=1)
        out, d = step, d * 2
    return out


def _summaries(machine: StateMachine, key: str, seg: str, event: str):
    """Pass 1, per (key, segment): the end state for every entry state (the composed transition)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in complete_groups(batches, [key, seg]):
            keys, segs = chunk[key].to_numpy(dtype=object), chunk[seg].to_numpy(dtype=np.int64)
            gid, starts, ends = group_layout(keys, segs)
            funcs, _ = _row_functions(machine, chunk[event].to_numpy(dtype=object))
            composed = _prefix_compose(funcs, np.arange(len(keys)) - starts[gid])
            yield pd.DataFrame({key: keys[starts], seg: segs[starts], "_ends": list(composed[ends - 1])})

    return run


def _entry_states(machine: StateMachine, key: str, seg: str):
    """Pass 2, per key: fold the segments' composed transitions in order into entry states."""
    start = machine.index[machine.start]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in complete_groups(batches, [key]):
            keys = chunk[key].to_numpy(dtype=object)
            entries, cur, state = [], None, start
            for k, ends in zip(keys, chunk["_ends"]):
                if k != cur:
                    cur, state = k, start
                entries.append(state)
                state = int(ends[state])
            yield pd.DataFrame({key: keys, seg: chunk[seg].to_numpy(dtype=np.int64), "_entry": np.array(entries, dtype=np.int32)})

    return run


def _alerts(machine: StateMachine, key: str, seg: str, event: str, carry: Sequence[str]):
    """Pass 3: replay each segment from its entry state; keep the rows that raise an alert."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in complete_groups(batches, [key, seg]):
            keys, segs = chunk[key].to_numpy(dtype=object), chunk[seg].to_numpy(dtype=np.int64)
            gid, starts, _ = group_layout(keys, segs)
            funcs, alerts = _row_functions(machine, chunk[event].to_numpy(dtype=object))
            pos = np.arange(len(keys)) - starts[gid]
            composed = _prefix_compose(funcs, pos)
            entry = chunk["_entry"].to_numpy(dtype=np.int64)
            before = entry.copy()
            later = np.flatnonzero(pos > 0)
            before[later] = composed[later - 1, entry[later]]
            keep = alerts[np.arange(len(keys)), before]
            if keep.any():
                yield chunk.loc[keep, list(carry)]

    return run


def run_state_machine(
    df: DataFrame, machine: StateMachine, key: str, order: Sequence[str], seg: Column, event: str, carry: Sequence[str], schema: str
) -> DataFrame:
    """Rows (columns `carry`) at which the machine raises an alert, per key in `order`.

    Parallel over (key, segment): pass 1 composes each segment's transition
    function (end state for every entry state); a small per-key pass folds
    those functions to find each segment's entry state; pass 3 replays each
    segment from its entry state. A hot key is split across segments, and
    inside a task the transitions are composed with numpy (a doubling scan
    over all rows of a chunk), not stepped row by row.
    """
    base = df.withColumn("_seg", seg)
    sorted_rows = base.repartition("_seg", key).sortWithinPartitions(key, "_seg", *order)
    summaries = sorted_rows.select(key, "_seg", event).mapInPandas(
        _summaries(machine, key, "_seg", event), f"{key} string, _seg bigint, _ends array<int>"
    )
    entries = (
        summaries.repartition(key)
        .sortWithinPartitions(key, "_seg")
        .mapInPandas(_entry_states(machine, key, "_seg"), f"{key} string, _seg bigint, _entry int")
    )
    replay = (
        base.join(entries, [key, "_seg"], "inner")
        .repartition("_seg", key)
        .sortWithinPartitions(key, "_seg", *order)
    )
    cols = list(dict.fromkeys([*carry, key, "_seg", event, "_entry"]))
    return replay.select(*cols).mapInPandas(_alerts(machine, key, "_seg", event, carry), schema)
