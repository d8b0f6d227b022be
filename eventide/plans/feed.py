"""Jobs over the raw click topic: parse and quarantine, publish, convert, and window.

Each line is 'user, url, ts' as typed by producers; see
`eventide.sources.lines.parse_click_lines` for what makes a line clean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import tokens
from eventide.functions.time import event_text
from eventide.plans.clicks import clicks, top_urls
from eventide.session import work_path
from eventide.sinks.topics import TopicFolder, TopicServer, topic_frame
from eventide.sources.lines import CLEAN, parse_click_lines
from eventide.sources.tables import read_table

PARSED_COLUMNS = ["msg_offset", "status", "user_name", "url", "ts", "event_time", "raw"]


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_feed")


def parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_click_lines(feed(spark, data_dir)).withColumnRenamed("value", "raw")


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_feed(spark, data_dir).where(F.col("status") == CLEAN)


def quarantined_feed(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Clean lines of the feed, after the parsed lines were written once with dirty lines quarantined.

    The table under the job's work folder holds status=clean and
    status=dirty (raw text kept); the clean part is read back (a pruned read).
    """
    root = work_path(spark, job)
    write_parsed_feed(parsed_feed(spark, data_dir), root)
    return spark.read.schema(PARSED_SCHEMA).parquet(root).where(F.col("status") == CLEAN)


def write_parsed_feed(parsed: DataFrame, path: str, mode: str = "append") -> None:
    """Clean clicks and quarantined dirty lines in one pass, as one table partitioned by status.

    `<path>/status=clean` is the click table (typed fields and the raw line),
    `<path>/status=dirty` the quarantine (raw text; typed fields are null).
    """
    parsed.select("msg_offset", "user_name", "url", "ts", "event_time", "raw", "status").write.mode(mode).partitionBy(
        "status"
    ).parquet(path)


PARSED_SCHEMA = "msg_offset bigint, user_name string, url string, ts bigint, event_time timestamp, raw string, status string"


def parse_click_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with status clean/dirty, typed fields for clean lines and the raw text.

    The lines are parsed once and written as the click table (clean) and the
    quarantine table (dirty); the result is read back from those tables.
    """
    root = work_path(spark, "click_feed")
    write_parsed_feed(parsed_feed(spark, data_dir), root)
    return spark.read.schema(PARSED_SCHEMA).parquet(root).select(*PARSED_COLUMNS)


def top_urls_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two most viewed URLs per 10-second window sliding every 5 seconds, from clean lines; written to a table."""
    timed = quarantined_feed(spark, data_dir, "feed_top_urls_lines").where("event_time IS NOT NULL")
    ranked = top_urls(timed)
    path = work_path(spark, "feed_top_urls")
    ranked.write.parquet(path)
    return spark.read.parquet(path)


def union_click_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks from the typed table and the clean raw feed in one frame, duplicates kept."""
    table = clicks(spark, data_dir).select(F.lit("table").alias("source"), "user_name", "url", "ts")
    lines = clean_feed(spark, data_dir).select(F.lit("feed").alias("source"), "user_name", "url", "ts")
    return table.unionByName(lines)


def clicks_to_topic(spark: SparkSession, data_dir: str, topics: TopicServer | TopicFolder | None = None) -> DataFrame:
    """Publish each clean click to topic events: key msg_offset, value its Event{...} text; the topic is read back.

    Dirty lines are quarantined. A click whose time no timestamp can hold has
    no such text and is left out. Without `topics` a new folder holds the topic.
    """
    topics = topics or TopicFolder(work_path(spark, "topics"))
    c = quarantined_feed(spark, data_dir, "clicks_to_topic").where("event_time IS NOT NULL")
    topics.publish(topic_frame(c, F.col("msg_offset"), event_text(F.col("user_name"), F.col("url"), F.col("ts")), "events"))
    return topics.messages(spark, "events").select(F.col("key").cast("bigint").alias("msg_offset"), "value")


def click_feed_to_json(spark: SparkSession, data_dir: str, topics: TopicServer | TopicFolder | None = None) -> DataFrame:
    """Publish each clean line to topic click_json as {user_name, url, ts}, every member present; the topic is read back.

    Dirty lines are quarantined. Without `topics` a new folder holds the topic.
    """
    topics = topics or TopicFolder(work_path(spark, "topics"))
    c = quarantined_feed(spark, data_dir, "click_feed_to_json")
    value = F.to_json(F.struct("user_name", "url", "ts"), {"ignoreNullFields": "false"})
    topics.publish(topic_frame(c, F.col("msg_offset"), value, "click_json"))
    sent = topics.messages(spark, "click_json").withColumn("click", F.from_json("value", "user_name string, url string, ts bigint"))
    return sent.select(F.col("key").cast("bigint").alias("msg_offset"), "click.*", "value")


def arrival_window_word_count(spark: SparkSession, data_dir: str, size_s: int = 5, offset_s: int = 1) -> DataFrame:
    """Word count of raw lines in tumbling arrival-time windows of `size_s` seconds offset by `offset_s`."""
    f = feed(spark, data_dir)
    us = F.unix_micros("arrival")
    size, offset = size_s * 1_000_000, offset_s * 1_000_000
    start = us - F.pmod(us - F.lit(offset), F.lit(size))
    words = f.select(start.alias("_ws"), F.explode(tokens(F.col("value"))).alias("word"))
    return words.groupBy("_ws", "word").agg(F.count(F.lit(1)).alias("cnt")).select(
        F.timestamp_micros("_ws").alias("window_start"), F.timestamp_micros(F.col("_ws") + size).alias("window_end"), "word", "cnt"
    )
