"""Cleaning the raw shop behavior log (user,item,category,behavior,ts lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import split_fields
from eventide.functions.time import datetime_text, parse_integer_text
from eventide.session import work_path
from eventide.sinks.files import write_lines
from eventide.sources.tables import read_table

# Kept period, in epoch seconds: 2017-11-25 00:00:00 to 2017-12-04 00:00:00 UTC, both included.
PERIOD_START_S = 1_511_568_000
PERIOD_END_S = 1_512_345_600


def classify_lines(lines: DataFrame, start_s: int = PERIOD_START_S, end_s: int = PERIOD_END_S) -> DataFrame:
    """Add `_secs` (epoch seconds of the fifth field) and `_kept` to (line_no, line) rows."""
    fields = split_fields(F.col("line"), ",")
    secs = F.when(F.size(fields) >= 5, parse_integer_text(F.get(fields, 4)))
    kept = F.coalesce(secs.between(start_s, end_s), F.lit(False))
    return lines.withColumn("_secs", secs).withColumn("_kept", kept)


def clean_lines(classified: DataFrame) -> DataFrame:
    et = F.timestamp_seconds(F.col("_secs"))
    date, hour = F.date_format(et, "yyyy-MM-dd"), F.date_format(et, "HH")
    return classified.where("_kept").select(
        "line_no", et.alias("event_time"), date.alias("event_date"), hour.alias("event_hour"),
        F.concat_ws(",", F.col("line"), datetime_text(et), date, hour).alias("out_line"),
    )


def behavior_log_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept lines with their datetime, date and hour; writes out_line text files and a dirty output."""
    classified = classify_lines(read_table(spark, data_dir, "behavior_log"))
    cleaned = clean_lines(classified)
    root = work_path(spark, "behavior_log")
    write_lines(cleaned, "out_line", f"{root}/clean")
    classified.where(~F.col("_kept")).select("line").write.text(f"{root}/dirty")
    return cleaned


def kept_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """(event_date, secs, user, behavior) of the lines that cleaning keeps."""
    fields = split_fields(F.col("line"), ",")
    kept = classify_lines(read_table(spark, data_dir, "behavior_log")).where("_kept")
    date = F.date_format(F.timestamp_seconds("_secs"), "yyyy-MM-dd").alias("event_date")
    return kept.select(date, F.col("_secs").alias("secs"), F.get(fields, 0).alias("user"), F.get(fields, 3).alias("behavior"))


def daily_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the users who viewed, then put something in cart or favorites, then bought.

    A step counts from the time of the first one before it. These times are
    partial aggregates per user and day, so a busy user is no burden on one task.
    """
    steps, user = kept_steps(spark, data_dir), ["event_date", "user"]
    viewed = steps.groupBy(*user).agg(F.min(F.when(F.col("behavior") == "pv", F.col("secs"))).alias("viewed"))
    chose, bought = F.col("behavior").isin("cart", "fav"), F.col("behavior") == "buy"
    after = (
        steps.where(chose | bought)
        .join(viewed, user)
        .where("secs >= viewed")
        .groupBy(*user)
        .agg(F.min(F.when(chose, F.col("secs"))).alias("chosen"), F.max(F.when(bought, F.col("secs"))).alias("bought"))
    )
    days = viewed.join(after, user, "left").groupBy("event_date").agg(
        F.count("viewed").alias("viewers"), F.count("chosen").alias("choosers"), F.count_if(F.col("bought") >= F.col("chosen")).alias("buyers")
    )
    return days.withColumn("buy_rate", F.try_divide("buyers", "viewers"))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first seen on a day, how many are active on each day since."""
    active = kept_steps(spark, data_dir).select("user", "event_date").distinct()
    first = active.groupBy("user").agg(F.min("event_date").alias("cohort_date"))
    day_no = F.date_diff(F.to_date("event_date"), F.to_date("cohort_date")).alias("day_no")
    days = active.join(first, "user").groupBy("cohort_date", day_no).agg(F.count("*").alias("active_users"))
    sizes = days.where("day_no = 0").select("cohort_date", F.col("active_users").alias("cohort_users"))
    found = days.join(sizes, "cohort_date").withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    return found.select("cohort_date", "day_no", "cohort_users", "active_users", "retention")
