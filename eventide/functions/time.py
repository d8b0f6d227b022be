"""Time columns: epoch conversions, strict text parsing, window arithmetic, event text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict 'yyyy-MM-dd HH:mm:ss' text; anything else (slashes, 'T', no seconds) is unreadable.
DATETIME_TEXT = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# Strict 'yyyyMMddHHmmss' text.
COMPACT_TEXT = r"\A\d{14}\z"
# An optional minus and digits.
INTEGER_TEXT = r"\A-?\d+\z"


def parse_datetime_text(col: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' read as UTC; null unless it matches exactly and is a real instant."""
    return F.when(col.rlike(DATETIME_TEXT), F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss")))


def parse_integer_text(col: Column) -> Column:
    """Optional '-' and digits that fit a BIGINT, else null."""
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("bigint"))


def millis_to_timestamp(col: Column) -> Column:
    return F.timestamp_millis(col)


def floor_to(col: Column, size: int, offset: int = 0) -> Column:
    """Largest `offset + k * size` not above `col` (floor, also below zero)."""
    return col - F.pmod(col - F.lit(offset), F.lit(size))


def datetime_text(ts: Column) -> Column:
    """UTC 'yyyy-MM-dd HH:mm:ss' of a timestamp."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def event_time_text(ts_ms: Column) -> Column:
    """Epoch ms as 'yyyy-MM-dd HH:mm:ss.f': the millisecond fraction without trailing zeros, at least one digit."""
    frac = F.lpad(F.pmod(ts_ms, F.lit(1000)).cast("string"), 3, "0")
    frac = F.regexp_replace(frac, "0+\\z", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    return F.concat(datetime_text(F.timestamp_millis(ts_ms)), F.lit("."), frac)


def event_text(user: Column, url: Column, ts_ms: Column) -> Column:
    """The click's display text, Event{user='U', url='L', timestamp=T}; nulls written as null."""
    return F.concat(
        F.lit("Event{user='"), F.coalesce(user, F.lit("null")),
        F.lit("', url='"), F.coalesce(url, F.lit("null")),
        F.lit("', timestamp="), event_time_text(ts_ms), F.lit("}"),
    )
