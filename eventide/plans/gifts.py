"""Jobs over live-stream gifts: time parsing, weighted times, daily leaderboards and
10-minute window totals indexed as documents.

Gift times are 'yyyy-MM-dd HH:mm:ss' text in UTC; rows whose time does not
match exactly, or whose count is null, are dirty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.aggregates import weighted_average
from eventide.functions.time import floor_to, parse_datetime_text
from eventide.operators.ranking import top_n
from eventide.sources.tables import read_table

WINDOW_MS = 600_000


def gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gift_records").withColumn("event_time", parse_datetime_text(F.col("gift_time")))


def valid_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    g = gifts(spark, data_dir)
    return g.where(F.col("event_time").isNotNull() & F.col("gift_count").isNotNull())


def dirty_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dirty output: rows with an unreadable time or a null count."""
    g = gifts(spark, data_dir)
    return g.where(F.col("event_time").isNull() | F.col("gift_count").isNull()).drop("event_time")


def gift_time_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gift time as a timestamp, epoch milliseconds and 'yyyyMMddHHmmss' (null when unreadable)."""
    g = gifts(spark, data_dir)
    return g.select(
        "host_id", "fans_id", "gift_time", "event_time",
        F.unix_millis("event_time").alias("epoch_ms"),
        F.date_format("event_time", "yyyyMMddHHmmss").alias("compact"),
    )


def weighted_avg_gift_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, the gift-weighted average gift time in epoch milliseconds."""
    g = valid_gifts(spark, data_dir)
    return g.groupBy("host_id").agg(weighted_average(F.unix_millis("event_time"), F.col("gift_count")).alias("avg_ms"))


def daily_gift_leaderboard(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per host and UTC day, the `n` fans with the largest gift totals."""
    g = valid_gifts(spark, data_dir)
    totals = g.groupBy("host_id", F.date_format("event_time", "yyyy-MM-dd").alias("day"), "fans_id").agg(
        F.sum("gift_count").cast("bigint").alias("total")
    )
    top = top_n(totals, ["host_id", "day"], [F.col("total").desc(), F.col("fans_id").asc()], n)
    return top.select("host_id", "day", F.col("rank").cast("int"), "fans_id", "total")


def gift_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gift totals per host, fan and 10-minute window, each with the id of its document; see `streams.gift_window_totals` for the index."""
    end = floor_to(F.unix_millis("event_time"), WINDOW_MS) + WINDOW_MS
    totals = valid_gifts(spark, data_dir).groupBy("host_id", "fans_id", end.alias("_end")).agg(F.sum("gift_count").cast("bigint").alias("gift_count"))
    return totals.select(
        "host_id", "fans_id", F.timestamp_millis("_end").alias("window_end"), "gift_count",
        gift_document_id(F.col("host_id"), F.col("fans_id"), F.col("_end")).alias("doc_id"),
    )


TOTALS_SCHEMA = "host_id string, fans_id string, window_end timestamp, gift_count bigint, doc_id string"


def gift_document_id(host, fan, end_ms):
    """Injective id: the host's length prefix fixes where the host ends; the window end follows the last '|'."""
    return F.concat(F.char_length(host).cast("string"), F.lit(":"), host, F.lit("|"), fan, F.lit("|"), end_ms.cast("string"))


def gift_documents(totals: DataFrame) -> DataFrame:
    """(doc_id, body) pairs for a document index; re-indexing a total replaces its document."""
    body = F.to_json(F.struct("host_id", "fans_id", F.date_format("window_end", "yyyy-MM-dd HH:mm:ss").alias("window_end"), "gift_count"))
    return totals.select("doc_id", body.alias("body"))
