"""Ordered per-key scans that stay parallel when one key is huge.

A running aggregate or a look-back (`lag`) over `Window.partitionBy(key)`
puts every row of a key into one task. With one key holding a third of all
rows that task becomes the whole job. These helpers cut each key's ordered
rows into *segments* (consecutive ranges of the order, e.g. 10 minutes of
event time) and partition windows by (key, segment):

* `running` computes decomposable running aggregates (count, sum, max, min,
  first, min/max of a struct) inside each segment, and adds the carry of all
  earlier segments of the key, taken from a small per-segment summary table.
* `with_lookback` attaches, to each segment, the last `k` rows of the key that
  precede it, so `lag(.., j <= k)` inside (key, segment) windows is exact.
* `cut_busy_keys` gives a segment only to the rows of the few keys that are
  too large for one task. `running` then summarises those keys alone.

The segment column must be monotone in the order (the order's leading
column divided into ranges), so that segment order equals row order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEG = "_seg"

#: A key with more rows than this is cut, if it is among the MOST_CUT largest.
#: These are few enough to broadcast however large the table is, and a key that
#: stays whole has at most BUSY_ROWS rows or less than 1 / MOST_CUT of all rows.
BUSY_ROWS, MOST_CUT = 10_000, 100_000


def segment_of(col: Column, size: int) -> Column:
    """Segment number of a BIGINT order column: floor(col / size)."""
    return ((col - F.pmod(col, F.lit(size))) / F.lit(size)).cast("bigint")


def segment_of_time(col: Column, size_ms: int) -> Column:
    """Segment number of a TIMESTAMP order column, in `size_ms` ranges."""
    return segment_of(F.unix_micros(col), size_ms * 1000)


def cut_busy_keys(df: DataFrame, keys: Sequence[str], seg: Column, counted: DataFrame, rows: Column | None = None) -> DataFrame:
    """Add column `segment`: `seg` for rows of keys with very many rows in `counted`, null for keys that stay whole.

    If `counted` already has one row per key, `rows` is its number of rows.
    """
    sizes = counted.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")) if rows is None else counted.withColumn("_rows", rows)
    busy = sizes.where(F.col("_rows") > BUSY_ROWS).orderBy(F.desc("_rows"), *keys).limit(MOST_CUT).select(*keys, F.lit(True).alias("_busy"))
    return df.join(F.broadcast(busy), [*keys], "left").withColumn("segment", F.when(F.col("_busy"), seg)).drop("_busy")


@dataclass(frozen=True)
class Agg:
    """A running aggregate: kind is count, sum, max, min, first, min_struct, max_struct or prev.

    `prev` is the value of the key's previous row in order (null for the
    first row), i.e. `lag(col, 1)` over the whole key.
    """

    name: str
    kind: str
    col: Column | None = None


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    seg: Column | str,
    aggs: Sequence[Agg],
) -> DataFrame:
    """Add running aggregates over each key's rows in `order` (frame: first row to current).

    `seg` must be non-decreasing in `order` within a key. Keys are compared
    with SQL equality, so callers drop null keys first. `seg` can also name a
    column made by `cut_busy_keys`. It stays in the result, so that a further
    scan of the same keys finds its rows in place.
    """
    keys = list(keys)
    named = isinstance(seg, str)
    part = seg if named else SEG
    base = df if named else df.withColumn(SEG, seg)
    cut = base.where(F.col(part).isNotNull()) if named else base
    w_seg = Window.partitionBy(*keys, part).orderBy(*order)
    w_in = w_seg.rowsBetween(Window.unboundedPreceding, 0)
    local = base
    if any(a.kind == "prev" for a in aggs):
        local = local.withColumn("_pos", F.row_number().over(w_seg))
    summary_cols = [F.count(F.lit(1)).alias("_n")]
    for a in aggs:
        lc = f"_l_{a.name}"
        if a.kind == "count":
            local = local.withColumn(lc, F.count(F.lit(1)).over(w_in))
            summary_cols.append(F.count(F.lit(1)).alias(f"_s_{a.name}"))
        elif a.kind == "sum":
            local = local.withColumn(lc, F.sum(a.col).over(w_in))
            summary_cols.append(F.sum(a.col).alias(f"_s_{a.name}"))
        elif a.kind in ("max", "max_struct"):
            local = local.withColumn(lc, F.max(a.col).over(w_in))
            summary_cols.append(F.max(a.col).alias(f"_s_{a.name}"))
        elif a.kind in ("min", "min_struct"):
            local = local.withColumn(lc, F.min(a.col).over(w_in))
            summary_cols.append(F.min(a.col).alias(f"_s_{a.name}"))
        elif a.kind == "first":
            local = local.withColumn(lc, F.first(a.col).over(w_in))
            summary_cols.append(F.min_by(a.col, F.struct(*order)).alias(f"_s_{a.name}"))
        elif a.kind == "prev":
            local = local.withColumn(lc, F.lag(a.col, 1).over(w_seg))
            summary_cols.append(F.max_by(a.col, F.struct(*order)).alias(f"_s_{a.name}"))
        else:
            raise ValueError(f"unknown running aggregate kind {a.kind}")

    summary = cut.groupBy(*keys, part).agg(*summary_cols)
    w_prev = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.sum("_n").over(w_prev).alias("_carry_rows")]
    for a in aggs:
        s = F.col(f"_s_{a.name}")
        if a.kind in ("count", "sum"):
            carry_cols.append(F.sum(s).over(w_prev).alias(f"_c_{a.name}"))
        elif a.kind in ("max", "max_struct"):
            carry_cols.append(F.max(s).over(w_prev).alias(f"_c_{a.name}"))
        elif a.kind in ("min", "min_struct"):
            carry_cols.append(F.min(s).over(w_prev).alias(f"_c_{a.name}"))
        elif a.kind == "first":
            carry_cols.append(F.first(s).over(w_prev).alias(f"_c_{a.name}"))
        elif a.kind == "prev":
            # the last row of the nearest earlier segment (summaries exist only for non-empty ones)
            carry_cols.append(F.last(s).over(w_prev).alias(f"_c_{a.name}"))
    carry = summary.select(*keys, part, *carry_cols)

    out = local.join(carry, [*keys, part], "left" if named else "inner")
    has_prev = F.coalesce(F.col("_carry_rows"), F.lit(0)) > 0
    for a in aggs:
        lc, cc = F.col(f"_l_{a.name}"), F.col(f"_c_{a.name}")
        if a.kind in ("count", "sum"):
            val = F.when(has_prev, F.coalesce(cc, F.lit(0)) + lc).otherwise(lc)
            if a.kind == "sum":
                val = F.when(cc.isNull(), lc).when(lc.isNull(), cc).otherwise(cc + lc)
        elif a.kind in ("max", "max_struct"):
            val = F.when(cc.isNull(), lc).when(lc.isNull(), cc).when(lc > cc, lc).otherwise(cc)
        elif a.kind in ("min", "min_struct"):
            # On ties the carried value, from earlier rows, stays.
            val = F.when(cc.isNull(), lc).when(lc.isNull(), cc).when(lc < cc, lc).otherwise(cc)
        elif a.kind == "prev":
            val = F.when(F.col("_pos") == 1, cc).otherwise(lc)
        else:  # first
            val = F.when(has_prev, cc).otherwise(lc)
        out = out.withColumn(a.name, val)
    drop = [SEG, "_carry_rows", "_pos"] + [f"_l_{a.name}" for a in aggs] + [f"_c_{a.name}" for a in aggs]
    return out.drop(*drop)


HALO = "_halo"


def with_lookback(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    seg: Column,
    k: int,
) -> DataFrame:
    """Rows of `df` with a `_seg` column plus, per (key, segment), up to `k` halo rows.

    Halo rows (`_halo` true) are copies of the last `k` rows of the same key
    that precede the segment. A window partitioned by (keys, `_seg`) and
    ordered by `order` then sees the same `k` predecessors as a window over
    the whole key. Drop halo rows after the look-back.
    """
    keys, order = list(keys), list(order)
    base = df.withColumn(SEG, seg)
    payload = [c for c in base.columns if c not in keys and c != SEG]
    w_desc = Window.partitionBy(*keys, SEG).orderBy(*[F.col(c).desc() for c in order])
    tails = (
        base.withColumn("_rk", F.row_number().over(w_desc))
        .where(F.col("_rk") <= k)
        .groupBy(*keys, SEG)
        .agg(F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order + [p for p in payload if p not in order]]))).alias("_tail"))
    )
    w_seg = Window.partitionBy(*keys).orderBy(SEG)
    prev = F.array().cast(tails.schema["_tail"].dataType)
    for j in range(k, 0, -1):
        prev = F.concat(prev, F.coalesce(F.lag("_tail", j).over(w_seg), F.array().cast(tails.schema["_tail"].dataType)))
    halo_arr = F.slice(prev, F.greatest(F.size(prev) - k + 1, F.lit(1)), k)
    halo = (
        tails.withColumn("_prev_rows", halo_arr)
        .select(*keys, SEG, F.explode("_prev_rows").alias("_r"))
        .select(*keys, SEG, *[F.col("_r")[c].alias(c) for c in payload])
        .withColumn(HALO, F.lit(True))
    )
    return base.withColumn(HALO, F.lit(False)).unionByName(halo.select(*base.columns, HALO))


# ---------------------------------------------------------------- helpers for sorted Arrow batches
#
# Sequential logic that a window expression cannot state runs in `mapInPandas`
# over rows repartitioned by (key, segment) and sorted within partitions. The
# helpers below hand such a function whole groups, vectorised per chunk.


def complete_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Re-chunk batches sorted by `keys` so that no group is split across two chunks.

    Memory holds at most one batch plus the rows of one group.
    """
    rest: list[pd.DataFrame] = []

    def same_group(a: pd.Series, b: pd.Series) -> bool:
        return all(a[k] == b[k] for k in keys)

    for pdf in batches:
        if len(pdf) == 0:
            continue
        last = pdf.iloc[-1]
        same = np.ones(len(pdf), dtype=bool)
        for k in keys:
            same &= (pdf[k] == last[k]).to_numpy()
        # the last group is a suffix of the sorted batch
        first_of_last = 0 if same.all() else len(pdf) - int(np.argmin(same[::-1]))
        if first_of_last == 0:
            if rest and not same_group(rest[0].iloc[0], last):
                yield pd.concat(rest, ignore_index=True)
                rest = []
            rest.append(pdf)
            continue
        yield pd.concat(rest + [pdf.iloc[:first_of_last]], ignore_index=True)
        rest = [pdf.iloc[first_of_last:]]
    if rest:
        yield pd.concat(rest, ignore_index=True)


def group_layout(keys: np.ndarray, segs: np.ndarray):
    """For rows sorted by (key, segment): each row's group number, and group start and end rows."""
    new = np.r_[True, (keys[1:] != keys[:-1]) | (segs[1:] != segs[:-1])] if len(keys) else np.zeros(0, dtype=bool)
    gid = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    ends = np.r_[starts[1:], len(keys)].astype(np.int64)
    return gid, starts, ends
