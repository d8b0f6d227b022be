"""Jobs over phone presence in city grid cells: distinct phones per city, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordered import Agg, running
from eventide.sources.tables import read_table


def stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "phone_stays")


def city_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct phones per city and day (a two-level aggregate, no per-group sets)."""
    s = stays(spark, data_dir).where(F.col("day").rlike(r"\A\d{8}\z"))
    return s.groupBy("city_id", "day").agg(F.countDistinct("phone_hash").alias("phones"))


def approx_city_distinct_phones(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct phones per city, for when exact sets are too large."""
    s = stays(spark, data_dir)
    return s.groupBy("city_id").agg(F.approx_count_distinct("phone_hash", rsd).cast("double").alias("approx_phones"))


def valid_stays(s: DataFrame) -> DataFrame:
    """Stays whose enter time has 14 digits."""
    return s.where(F.col("enter_time").rlike(r"\A\d{14}\z"))


def first_visits(s: DataFrame) -> DataFrame:
    """One row per (city, phone) with the enter time of its first valid stay."""
    return valid_stays(s).groupBy("city_id", "phone_hash").agg(F.min("enter_time").alias("first_enter"))


def number_new_phones(firsts: DataFrame) -> DataFrame:
    """Number each city's phones 1, 2, ... in order of (first_enter, phone_hash).

    The running count is cut into hourly segments of first_enter, so a city
    holding a fifth of all phones is numbered by many tasks.
    """
    seg = F.substring("first_enter", 1, 10).cast("bigint")
    out = running(firsts, ["city_id"], [F.col("first_enter"), F.col("phone_hash")], seg, [Agg("distinct_phones", "count")])
    return out.select("city_id", "phone_hash", "first_enter", "distinct_phones")


def city_distinct_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct phones per city: one row when a city sees a phone for the first time."""
    return number_new_phones(first_visits(stays(spark, data_dir)))


def city_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between cities per day: successive stays of a phone in different cities."""
    s = valid_stays(stays(spark, data_dir)).select("phone_hash", "enter_time", "city_id")
    day = F.substring("enter_time", 1, 8)
    order = [F.col("enter_time"), F.col("city_id")]
    moves = running(s, ["phone_hash"], order, day.cast("bigint"), [Agg("from_city", "prev", F.col("city_id"))]).where("from_city != city_id")
    per_phone = moves.groupBy(day.alias("day"), "from_city", F.col("city_id").alias("to_city"), "phone_hash").agg(F.count("*").alias("n"))
    return per_phone.groupBy("day", "from_city", "to_city").agg(F.sum("n").alias("moves"), F.count("*").alias("phones"))
