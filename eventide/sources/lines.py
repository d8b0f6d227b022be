"""Text lines and comma-separated click lines.

`parse_click_lines` turns 'user, url, ts' text into typed clicks. Fields are
split on ',' (trailing empty fields dropped, others kept) and trimmed of
spaces and tabs. A line is clean with exactly three fields, a non-empty user
and url, and an integer time that fits a BIGINT; every other line is dirty
and keeps only its raw text, so it can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import split_fields, trim_blanks
from eventide.functions.time import parse_integer_text
from eventide.session import prepare

CLEAN, DIRTY = "clean", "dirty"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under `path` (column `value`)."""
    prepare(spark)
    return spark.read.text(path)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded lines from files arriving under `path` (column `value`)."""
    prepare(spark)
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


#: Milliseconds of the years 1 to 9999, which a timestamp can hold.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def parse_click_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Add status, user_name, url, ts and event_time (all null on dirty lines).

    A time outside the years 1 to 9999 keeps its line clean, with a null event_time.
    """
    fields = split_fields(F.col(value), ",")
    user, url, ts_text = (trim_blanks(F.get(fields, i)) for i in range(3))
    ts = parse_integer_text(ts_text)
    clean = F.coalesce((F.size(fields) == 3) & (user != "") & (url != "") & ts.isNotNull(), F.lit(False))
    return (
        df.withColumn("_clean", clean)
        .withColumn("status", F.when(F.col("_clean"), F.lit(CLEAN)).otherwise(F.lit(DIRTY)))
        .withColumn("user_name", F.when(F.col("_clean"), user))
        .withColumn("url", F.when(F.col("_clean"), url))
        .withColumn("ts", F.when(F.col("_clean"), ts))
        .withColumn("event_time", F.when(F.col("ts").between(FIRST_MS, LAST_MS), F.timestamp_millis("ts")))
        .drop("_clean")
    )
