"""Write small hand-built tables as Parquet so jobs can read them like real data."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from eventide.sources.schemas import BY_NAME


def write_tables(spark, tables: dict[str, list[tuple]]) -> str:
    folder = tempfile.mkdtemp(prefix="eventide-tables-")
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, BY_NAME[name])
        df.coalesce(1).write.parquet(os.path.join(folder, "_tmp_" + name))
        part = [f for f in os.listdir(os.path.join(folder, "_tmp_" + name)) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, "_tmp_" + name, part), os.path.join(folder, f"{name}.parquet"))
    return folder


def at(seconds: float) -> dt.datetime:
    """A UTC instant `seconds` after the epoch."""
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)
