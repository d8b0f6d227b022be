"""Visits: a user's clicks without a long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordered import Agg, cut_busy_keys, running, segment_of
from eventide.plans.clicks import KEY_SEGMENT_MS, dedupe_clicks, timed_user_clicks

PAUSE_MS = 1_800_000


def with_visit_start(clicks: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """Add `start_ts`, the time of the first click of the visit, to clicks with a user, a time and a segment.

    A click more than `pause_ms` after the user's previous one starts a visit. The
    latest start so far is carried along in the segments of busy users, so that one
    who never pauses is spread over many tasks.
    """
    order = [F.col("ts"), F.col("click_id")]
    before = running(clicks, ["user_name"], order, "segment", [Agg("before", "prev", F.col("ts"))])
    starts = F.when(F.col("before").isNull() | (F.col("ts") - F.col("before") > pause_ms), F.col("ts"))
    return running(before, ["user_name"], order, "segment", [Agg("start_ts", "max", starts)]).drop("before")


def _visits(clicks: DataFrame) -> DataFrame:
    """One row per visit of clicks with a user, a time and a segment."""
    visit, place = ["user_name", "start_ts"], F.struct("ts", "click_id")
    per_url = with_visit_start(clicks).groupBy(*visit, "url").agg(F.count("*").alias("clicks"), F.min(place).alias("first"), F.max(place).alias("last"))
    return per_url.groupBy(*visit).agg(
        F.max("last.ts").alias("end_ts"),
        F.sum("clicks").alias("clicks"),
        F.count("url").alias("pages"),
        F.min_by("url", "first").alias("entry_url"),
        F.max_by("url", "last").alias("exit_url"),
        F.coalesce(F.max(F.col("url") == "./pay"), F.lit(False)).alias("paid"),
    )


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit: its length, pages, entry and exit page, and whether the visitor reached payment."""
    clicks = dedupe_clicks(spark, data_dir).where("user_name is not null and ts is not null").select("click_id", "user_name", "url", "ts")
    clicks = cut_busy_keys(clicks, ["user_name"], segment_of(F.col("ts"), KEY_SEGMENT_MS), timed_user_clicks(spark, data_dir))
    # A constant segment lets Spark do every step for users who stay whole in one shuffle by user.
    whole = clicks.where("segment is null").withColumn("segment", F.lit(None).cast("bigint"))
    return _visits(whole).unionByName(_visits(clicks.where("segment is not null")))
