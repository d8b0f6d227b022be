"""Event-time windows over epoch-millisecond columns: tumbling, sliding, cumulative, early firing.

Windows are [start, end), aligned to the epoch (plus an optional offset), and
computed with exact integer arithmetic, so times before 1970 fall into their
own windows. Sliding and cumulative windows first pre-aggregate rows into
*panes* (the slide or step) with a map-side partial aggregate, and only then
expand panes into the windows that contain them: the shuffle carries one row
per key and pane instead of one row per input row and window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_to

#: Windows' lengths in a block of time in which a key's previous pane is looked up.
PANE_BLOCK = 100


def _bounds(start: Column, size: int) -> list[Column]:
    return [
        F.timestamp_millis(start).alias("window_start"),
        F.timestamp_millis(start + F.lit(size)).alias("window_end"),
    ]


def tumble_count(df: DataFrame, ts: str, size: int, keys: Sequence[str], out: str = "cnt", offset: int = 0) -> DataFrame:
    """Rows per key and tumbling window of `size` ms: keys, window_start, window_end, `out`."""
    start = floor_to(F.col(ts), size, offset)
    return (
        df.groupBy(*keys, start.alias("_ws"))
        .agg(F.count(F.lit(1)).alias(out))
        .select(*keys, *_bounds(F.col("_ws"), size), out)
    )


def hop_count(df: DataFrame, ts: str, size: int, slide: int, keys: Sequence[str], out: str = "cnt") -> DataFrame:
    """Rows per key and sliding window (`size` ms every `slide` ms)."""
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    panes = df.groupBy(*keys, floor_to(F.col(ts), slide).alias("_pane")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = F.array(*[F.lit(-j * slide) for j in range(size // slide)])
    return (
        panes.select(*keys, "_n", "_pane", F.explode(offsets).alias("_off"))
        .groupBy(*keys, (F.col("_pane") + F.col("_off")).alias("_ws"))
        .agg(F.sum("_n").alias(out))
        .select(*keys, *_bounds(F.col("_ws"), size), out)
    )


def hop_distinct_stats(df: DataFrame, ts: str, size: int, slide: int, who: str) -> DataFrame:
    """Per sliding window: pv (rows), uv (distinct `who`) and pv / uv.

    Rows are counted per (pane, who). A window counts `who` at their first
    pane in it, the one whose previous pane lies before the window, so nothing
    is kept per (window, who). Previous panes are looked up within blocks of
    time, so that a busy `who` is split across tasks; a pane is also seen by
    the next block if a window holds panes of both.
    """
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    per_pane = df.groupBy(floor_to(F.col(ts), slide).alias("_pane"), who).agg(F.count(F.lit(1)).alias("_n"))
    block = size * PANE_BLOCK
    own_block = floor_to(F.col("_pane"), block)
    blocks = F.array_distinct(F.array(own_block, floor_to(F.col("_pane") + (size - slide), block)))
    previous = F.lag("_pane").over(Window.partitionBy(who, "_block").orderBy("_pane"))
    placed = per_pane.withColumn("_block", F.explode(blocks)).withColumn("_previous", previous).where(F.col("_block") == own_block)
    offsets = F.array(*[F.lit(-j * slide) for j in range(size // slide)])
    start = F.col("_pane") + F.col("_off")
    is_first = F.col("_previous").isNull() | (F.col("_previous") < F.col("_ws"))
    return (
        placed.withColumn("_off", F.explode(offsets)).withColumn("_ws", start)
        .groupBy("_ws")
        .agg(F.sum("_n").alias("pv"), F.count_if(is_first).alias("uv"))
        .select(*_bounds(F.col("_ws"), size), "pv", "uv", (F.col("pv") / F.col("uv")).cast("double").alias("views_per_user"))
    )


def tumble_distinct(df: DataFrame, ts: str, size: int, who: str, out: str = "uv") -> DataFrame:
    """Distinct `who` per tumbling window, by (window, who) then window."""
    start = floor_to(F.col(ts), size)
    return (
        df.select(start.alias("_ws"), who).distinct()
        .groupBy("_ws").agg(F.count(F.lit(1)).alias(out))
        .select(*_bounds(F.col("_ws"), size), out)
    )


def cumulate_count(df: DataFrame, ts: str, step: int, max_size: int, keys: Sequence[str], out: str = "cnt") -> DataFrame:
    """Cumulative windows: each period of `max_size` ms, ends growing every `step` ms.

    A row at step index i of its period counts for every end at steps i+1 .. n.
    Ends with zero rows are not emitted.
    """
    if max_size % step:
        raise ValueError("period must be a multiple of the step")
    n_steps = max_size // step
    period = floor_to(F.col(ts), max_size)
    idx = ((F.col(ts) - period) / F.lit(step)).cast("bigint")
    panes = df.groupBy(*keys, period.alias("_ps"), idx.alias("_i")).agg(F.count(F.lit(1)).alias("_n"))
    ends = F.sequence(F.col("_i") + 1, F.lit(n_steps).cast("bigint"))
    return (
        panes.select(*keys, "_ps", "_n", F.explode(ends).alias("_e"))
        .groupBy(*keys, "_ps", "_e")
        .agg(F.sum("_n").alias(out))
        .select(
            *keys,
            F.timestamp_millis(F.col("_ps")).alias("window_start"),
            F.timestamp_millis(F.col("_ps") + F.col("_e") * step).alias("window_end"),
            out,
        )
    )


def early_fire_count(df: DataFrame, ts: str, size: int, tick: int, keys: Sequence[str]) -> DataFrame:
    """Running count per key and tumbling window at every tick inside the window, plus a final count.

    A row at time t is visible from the first tick >= t. Rows are pre-counted
    per first visible tick, then spread over the remaining ticks. One row per
    tick with a count above zero (is_final false, fire_time = tick) and one
    final row per window (is_final true, fire_time = end - 1 ms).
    """
    n_ticks = size // tick
    start = floor_to(F.col(ts), size)
    first_tick = F.ceil((F.col(ts) - start) / F.lit(tick)).cast("bigint")
    per_tick = df.groupBy(*keys, start.alias("_ws"), first_tick.alias("_ft")).agg(F.count(F.lit(1)).alias("_n"))
    running = (
        per_tick.where(F.col("_ft") < n_ticks)
        .select(*keys, "_ws", "_n", F.explode(F.sequence(F.col("_ft"), F.lit(n_ticks - 1).cast("bigint"))).alias("_k"))
        .groupBy(*keys, "_ws", "_k")
        .agg(F.sum("_n").alias("cnt"))
        .select(*keys, "_ws", (F.col("_ws") + F.col("_k") * tick).alias("_fire"), F.lit(False).alias("is_final"), "cnt")
    )
    final = (
        per_tick.groupBy(*keys, "_ws").agg(F.sum("_n").alias("cnt"))
        .select(*keys, "_ws", (F.col("_ws") + size - 1).alias("_fire"), F.lit(True).alias("is_final"), "cnt")
    )
    return running.unionByName(final).select(
        *keys, *_bounds(F.col("_ws"), size), F.timestamp_millis("_fire").alias("fire_time"), "is_final", F.col("cnt").cast("bigint").alias("cnt")
    )
