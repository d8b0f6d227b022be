"""Keyed timers replayed over event time.

`timer_rows`: each row produces an arrival row, and each distinct (key, time +
delay) a due row, as one timer per key and instant would.

`periodic_counts`: a key's first row arms a timer at t + period while none is
armed; when it fires it reports the key's lifetime row count up to the timer.
Each anchor depends on the previous firing, so the chain is sequential per
key; it is computed on event-time segments in three passes (see below) so
that a key holding a large share of all rows is not one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import complete_groups, group_layout, segment_of


def timer_rows(df: DataFrame, key: str, at: str, delay, row_id: str, out_at: str) -> DataFrame:
    """Arrival rows (kind 'arrival') plus one 'due' row per distinct (key, at + delay)."""
    arrivals = df.select(F.col(key), F.lit("arrival").alias("kind"), F.col(row_id), F.col(at).alias(out_at))
    due = (
        df.select(F.col(key), (F.col(at) + delay).alias(out_at))
        .distinct()
        .select(key, F.lit("due").alias("kind"), F.lit(None).cast(df.schema[row_id].dataType).alias(row_id), out_at)
    )
    return arrivals.unionByName(due)


# ---------------------------------------------------------------- periodic timers, split by time segment
#
# A key's timeline is cut into segments [lo, lo + L) of event time, L >= period.
# A timer armed at t fires at t + period, so the only state that crosses the
# start of a segment is "no timer armed" or "a timer due at T in [lo, lo + period)".
# Within a segment, entry T matters only through the first row after T, so a
# segment's effect on the next one is a short table of T ranges -> exit state.
# Pass 1 computes those tables for all (key, segment) in parallel; pass 2 folds
# them in segment order per key (one small row per segment and exit kind), which
# fixes each segment's entry state and the key's row count before it; pass 3
# replays every segment from its entry state in parallel and emits the firings.
# No pass holds more than one (key, segment) group, so a hot key is spread over
# as many tasks as it has segments.

NONE = np.iinfo(np.int64).min  # "no timer armed" in int64 arrays


def _segment_transfers(period: int, seg_len: int, key: str, ts: str):
    """Pass 1: per (key, segment), T ranges of an armed entry timer and the exit they lead to."""
    width = seg_len + period + 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in complete_groups(batches, [key, "_seg"]):
            k = chunk[key].to_numpy(dtype=object)
            s = chunk["_seg"].to_numpy(dtype=np.int64)
            u = chunk[ts].to_numpy(dtype=np.int64)
            n = len(u)
            gid, starts, ends = group_layout(k, s)
            lo = s[starts] * seg_len
            rel = u - lo[gid]
            comp = gid * width + rel
            arm_rel = rel + period
            nxt = np.searchsorted(comp, gid * width + arm_rel, side="right")
            nxt = np.where(nxt >= ends[gid], n, nxt)
            idx = np.arange(n)
            jump = np.append(np.where(arm_rel >= seg_len, idx, nxt), n)
            while True:  # pointer doubling to the end of each chain
                nj = jump[jump]
                if np.array_equal(nj, jump):
                    break
                jump = nj
            root = jump[:n]
            exit_of = np.append(np.where(root < n, u[np.minimum(root, n - 1)] + period, NONE), NONE)
            # candidate first rows after an entry timer T in [lo, lo + period)
            last = np.searchsorted(comp, np.arange(len(starts)) * width + (period - 1), side="right")
            counts = last - starts + 1
            grp = np.repeat(np.arange(len(starts)), counts)
            cand = starts[grp] + (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))
            inside = cand < ends[grp]
            a = np.where(cand == starts[grp], lo[grp], u[np.maximum(cand - 1, 0)])
            b = np.where(inside, np.minimum(u[np.minimum(cand, n - 1)], lo[grp] + period), lo[grp] + period)
            ex = np.where(inside, exit_of[np.minimum(cand, n)], NONE)
            keep = a < b
            grp, a, b, ex = grp[keep], a[keep], b[keep], ex[keep]
            # merge neighbouring ranges of a group that lead to the same exit
            head = np.r_[True, (grp[1:] != grp[:-1]) | (ex[1:] != ex[:-1])] if len(grp) else np.zeros(0, dtype=bool)
            pos = np.flatnonzero(head)
            tail = np.r_[pos[1:], len(grp)] - 1
            g = grp[pos]
            none_exit = exit_of[starts]
            yield pd.DataFrame({
                key: k[starts[g]], "_seg": s[starts[g]], "_rows": (ends - starts)[g],
                "_none_exit": pd.array(np.where(none_exit[g] == NONE, None, none_exit[g]), dtype="Int64"),
                "_from": a[pos], "_to": b[tail],
                "_exit": pd.array(np.where(ex[pos] == NONE, None, ex[pos]), dtype="Int64"),
            })

    return run


def _segment_entries(key: str):
    """Pass 2: fold each key's segment tables in order into entry states and prior row counts.

    A timer pending into a segment without rows gets an entry row of its own,
    so that pass 3 emits its firing.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in complete_groups(batches, [key]):
            keys = chunk[key].to_numpy(dtype=object)
            segs = chunk["_seg"].to_numpy(dtype=np.int64)
            rows = chunk["_rows"].to_numpy(dtype=np.int64)
            none_exit = chunk["_none_exit"].to_numpy(dtype=np.int64, na_value=NONE)
            lo_t = chunk["_from"].to_numpy(dtype=np.int64)
            hi_t = chunk["_to"].to_numpy(dtype=np.int64)
            exits = chunk["_exit"].to_numpy(dtype=np.int64, na_value=NONE)
            out_k, out_s, out_e, out_c = [], [], [], []
            i, n = 0, len(chunk)
            cur_key, state, carry, prev = None, NONE, 0, None
            while i < n:
                k, seg = keys[i], segs[i]
                j = i
                while j < n and keys[j] == k and segs[j] == seg:
                    j += 1
                if k != cur_key:
                    if cur_key is not None and state != NONE:
                        out_k.append(cur_key), out_s.append(prev + 1), out_e.append(state), out_c.append(carry)
                    cur_key, state, carry, prev = k, NONE, 0, None
                if state != NONE and seg != prev + 1:
                    out_k.append(k), out_s.append(prev + 1), out_e.append(state), out_c.append(carry)
                    state = NONE
                out_k.append(k), out_s.append(seg), out_e.append(state), out_c.append(carry)
                if state == NONE:
                    state = int(none_exit[i])
                else:
                    hit = i + int(np.flatnonzero((lo_t[i:j] <= state) & (state < hi_t[i:j]))[0])
                    state = int(exits[hit])
                carry += int(rows[i])
                prev = seg
                i = j
            if cur_key is not None and state != NONE:
                out_k.append(cur_key), out_s.append(prev + 1), out_e.append(state), out_c.append(carry)
            e = np.array(out_e, dtype=np.int64)
            yield pd.DataFrame({
                key: np.array(out_k, dtype=object), "_seg": np.array(out_s, dtype=np.int64),
                "_entry": pd.array(np.where(e == NONE, None, e), dtype="Int64"), "_carry": np.array(out_c, dtype=np.int64),
            })

    return run


def _segment_firings(period: int, seg_len: int, key: str, ts: str):
    """Pass 3: replay each segment from its entry state; one row per firing inside it."""
    width = seg_len + period + 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in complete_groups(batches, [key, "_seg"]):
            k = chunk[key].to_numpy(dtype=object)
            s = chunk["_seg"].to_numpy(dtype=np.int64)
            gid, starts, ends = group_layout(k, s)
            # the first row of every group is its entry row (_kind 0); data rows follow
            entry = chunk["_entry"].to_numpy(dtype=np.int64, na_value=NONE)[starts]
            carry = chunk["_carry"].to_numpy(dtype=np.int64, na_value=0)[starts]
            u = chunk[ts].to_numpy(dtype=np.int64, na_value=0)
            lo = s[starts] * seg_len
            first = starts + 1
            comp = gid * width + (u - lo[gid])
            comp[starts] = gid[starts] * width - 1  # entry rows sort before every data row
            g_all = np.arange(len(starts))

            def rows_upto(g, t):
                return np.searchsorted(comp, g * width + (t - lo[g]), side="right") - first[g]

            out_g, out_t, out_c = [], [], []
            has = entry != NONE
            g = g_all[has]
            out_g.append(g), out_t.append(entry[has]), out_c.append(carry[has] + rows_upto(g, entry[has]))
            cur = np.where(has, first + rows_upto(g_all, np.where(has, entry, 0)), first)
            live = cur < ends
            while live.any():
                g = g_all[live]
                armed = u[cur[live]] + period
                fires = armed - lo[g] < seg_len
                g, armed = g[fires], armed[fires]
                after = rows_upto(g, armed)
                out_g.append(g), out_t.append(armed), out_c.append(carry[g] + after)
                cur = np.full(len(starts), 0)
                cur[g] = first[g] + after
                live = np.zeros(len(starts), dtype=bool)
                live[g] = cur[g] < ends[g]
            g = np.concatenate(out_g)
            yield pd.DataFrame({key: k[starts[g]], "fire_ts": np.concatenate(out_t), "cnt": np.concatenate(out_c)})

    return run


def periodic_counts(df: DataFrame, key: str, ts: str, tie: str, period: int, segment: int | None = None) -> DataFrame:
    """One row per firing: key, fire_ts, cnt (lifetime rows of the key with time <= fire_ts).

    `segment` is the length of the event-time segments the work is split into
    (default six periods; never less than one period). `tie` is not needed:
    firings depend on times only, and rows with equal times count together.
    """
    seg_len = max(int(segment or 6 * period), int(period))
    rows = df.select(key, ts).withColumn("_seg", segment_of(F.col(ts), seg_len))
    transfers = (
        rows.repartition(key, "_seg")
        .sortWithinPartitions(key, "_seg", ts)
        .mapInPandas(
            _segment_transfers(period, seg_len, key, ts),
            f"{key} string, _seg bigint, _rows bigint, _none_exit bigint, _from bigint, _to bigint, _exit bigint",
        )
    )
    entries = (
        transfers.repartition(key)
        .sortWithinPartitions(key, "_seg", "_from")
        .mapInPandas(_segment_entries(key), f"{key} string, _seg bigint, _entry bigint, _carry bigint")
    )
    data = rows.select(key, "_seg", F.lit(1).alias("_kind"), ts, F.lit(None).cast("bigint").alias("_entry"), F.lit(None).cast("bigint").alias("_carry"))
    marks = entries.select(key, "_seg", F.lit(0).alias("_kind"), F.lit(None).cast("bigint").alias(ts), "_entry", "_carry")
    return (
        data.unionByName(marks)
        .repartition(key, "_seg")
        .sortWithinPartitions(key, "_seg", "_kind", ts)
        .mapInPandas(_segment_firings(period, seg_len, key, ts), f"{key} string, fire_ts bigint, cnt bigint")
    )
