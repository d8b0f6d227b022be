"""Declaring event time: a typed timestamp column from epoch numbers or text, and its watermark.

A bounded-disorder watermark `max(event_time) - delay` is Spark's
`withWatermark`; it only matters for streams (batch plans ignore it). Rows
whose event time cannot be read are kept with a null event time, so callers
can route them as dirty before aggregating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import parse_datetime_text

UNITS = {
    "ms": F.timestamp_millis,
    "s": F.timestamp_seconds,
    "us": F.timestamp_micros,
}


def event_time_of(col: Column, unit: str = "ms") -> Column:
    """A UTC timestamp from epoch numbers (`unit` ms, s or us) or from 'yyyy-MM-dd HH:mm:ss' text (`unit` 'text')."""
    if unit == "text":
        return parse_datetime_text(col)
    if unit not in UNITS:
        raise ValueError(f"unknown time unit {unit!r}")
    return UNITS[unit](col)


def with_event_time(
    df: DataFrame, source: str, out: str = "event_time", unit: str = "ms", truncate_to: str | None = None,
    delay: str | None = None,
) -> DataFrame:
    """Add `out` as the event time read from column `source`, optionally truncated and watermarked.

    `truncate_to` ('second', 'minute', ...) truncates the instant, as a table
    declaring its time at second precision does. `delay` ('2 seconds') sets a
    bounded-disorder watermark on a stream.
    """
    et = event_time_of(F.col(source), unit)
    if truncate_to:
        et = F.date_trunc(truncate_to, et)
    out_df = df.withColumn(out, et)
    return out_df.withWatermark(out, delay) if delay else out_df
