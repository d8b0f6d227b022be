"""Late-data tagging against a bounded-disorder watermark, in arrival order.

The watermark seen by a row is the largest event time among rows that
arrived strictly before it, minus the delay and 1 ms. A row belongs to the
tumbling window containing its time; it is on time while the window's last
instant (end - 1 ms) is after the watermark, accepted late within the allowed
lateness, and too late beyond it.

The row's own time never changes its tag (t - delay - 1 < end - 1 for any
delay >= 0), so an inclusive running maximum gives the same tags as the
strict one. That maximum is global; it runs on arrival-time segments: a
per-segment maximum table (one row per segment) carries the prefix into each
segment, so no single task sees all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import floor_to
from eventide.operators.ordered import Agg, running

ON_TIME, LATE_ACCEPTED, TOO_LATE = "on_time", "late_accepted", "too_late"


def tag_late(
    df: DataFrame,
    ts: str,
    arrival_order: Sequence[Column],
    seg: Column,
    size: int,
    delay: int,
    lateness: int,
    tag: str = "tag",
) -> DataFrame:
    """Add `_ws` (window start ms) and `tag` to rows with non-null `ts`."""
    seen = running(df, [], arrival_order, seg, [Agg("_max_seen", "max", F.col(ts))])
    watermark = F.col("_max_seen") - F.lit(delay + 1)
    start = floor_to(F.col(ts), size)
    last_instant = start + F.lit(size - 1)
    label = (
        F.when(last_instant > watermark, F.lit(ON_TIME))
        .when(watermark < last_instant + F.lit(lateness), F.lit(LATE_ACCEPTED))
        .otherwise(F.lit(TOO_LATE))
    )
    return seen.withColumn("_ws", start).withColumn(tag, label).drop("_max_seen")
