"""Counts that a stream reports more than once: before their window ends, or anew with every click."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.time import floor_to
from eventide.operators.ordered import Agg, running, segment_of
from eventide.operators.running import count_changelog
from eventide.operators.windows import early_fire_count
from eventide.streaming.carried import OPEN, Write, run_carrying, still_open, written_so_far

COUNTED = "url string, ts bigint, known_until bigint"
EARLY_COUNTS = "url string, window_start timestamp, window_end timestamp, fire_time timestamp, is_final boolean, cnt bigint"
TOTALS = "user_name string, total bigint"
CHANGES = "click_id bigint, op string, user_name string, cnt bigint"
SIZE_MS, TICK_MS, LATENESS_MS, SEGMENT_MS = 10_000, 1_000, 60_000, 60_000


def early_counts(clicks: DataFrame, folder: str, available_now: bool = False) -> StreamingQuery:
    """Clicks per URL and 10-second window, reported for every second of the window and at its end.

    Clicks come in order of `ingest_time`, up to a minute after their own time, so
    a second's count is certain, and written to `counts` in `folder`, a minute
    later. Only clicks of windows that have not ended are kept. Clicks without
    a URL or a time, with one after their arrival or too late go to `set_aside`.
    """

    def step(batch: DataFrame, before: DataFrame, write: Write) -> None:
        time, arrival = F.timestamp_millis("ts"), F.col("ingest_time")
        timely = F.col("url").isNotNull() & (time <= arrival) & (F.timestamp_millis(F.col("ts") + LATENESS_MS) >= arrival)
        accepted = F.coalesce(timely, F.lit(False))
        reported = before.agg(F.max("known_until")).first()[0]
        known_until = (batch.agg(F.max(F.unix_millis(arrival))).first()[0] or 0) - LATENESS_MS
        known_until = known_until if reported is None else max(known_until, reported)
        rows = before.drop("known_until").unionByName(batch.where(accepted).select("url", "ts"))
        write("counts", _between(early_fire_count(rows, "ts", SIZE_MS, TICK_MS, ["url"]), reported, known_until))
        unended = rows.where(floor_to(F.col("ts"), SIZE_MS) + SIZE_MS > known_until)
        write(OPEN, unended.withColumn("known_until", F.lit(known_until).cast("long")))
        write("set_aside", batch.where(~accepted))

    return run_carrying(clicks, step, COUNTED, folder, available_now)


def _between(counts: DataFrame, first: int | None, end: int | None) -> DataFrame:
    """The counts due from `first` on and before `end`, in epoch ms."""
    due = F.unix_millis("fire_time")
    return counts.where((due >= first if first is not None else F.lit(True)) & (due < end if end is not None else F.lit(True)))


def all_early_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every report once the stream has come to its end, which ends all windows."""
    rows = still_open(spark, folder, COUNTED)
    reported = rows.agg(F.max("known_until")).first()[0]
    rest = _between(early_fire_count(rows, "ts", SIZE_MS, TICK_MS, ["url"]), reported, None)
    return written_so_far(spark, folder, "counts", EARLY_COUNTS).unionByName(rest)


def count_changes(clicks: DataFrame, folder: str, available_now: bool = False) -> StreamingQuery:
    """The changelog of each user's number of clicks, in `changes` in `folder`.

    A user's first click inserts a count; each later one takes back the old count
    and gives the new one. Clicks of one micro-batch are taken in order of (ts,
    click_id); those without a user or a time don't count.
    """

    def step(batch: DataFrame, before: DataFrame, write: Write) -> None:
        timed = batch.where("user_name is not null and ts is not null").select("click_id", "user_name", "ts")
        order = [F.col("ts"), F.col("click_id")]
        counted = running(timed, ["user_name"], order, segment_of(F.col("ts"), SEGMENT_MS), [Agg("n", "count")])
        counted = counted.join(before, "user_name", "left").withColumn("n", F.col("n") + F.coalesce("total", F.lit(0)))
        write("changes", count_changelog(counted, "n", ["click_id", "user_name"]).select("click_id", "op", "user_name", "cnt"))
        new = timed.groupBy("user_name").agg(F.count("*").alias("total"))
        write(OPEN, before.unionByName(new).groupBy("user_name").agg(F.sum("total").alias("total")))

    return run_carrying(clicks, step, TOTALS, folder, available_now)
