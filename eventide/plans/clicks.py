"""Jobs over the click table: projections, filters, routes, windows, rankings,
running per-user state, timers and late data.

Clicks are (click_id, user_name, url, ts epoch ms, ingest_time). About 1% are
redelivered copies (identical rows); user names, URLs and times can be null;
one crawler holds a large share of rows. Per-key ordered jobs therefore run
on (key, time segment) partitions, see `eventide.operators.ordered`.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.text import after_first, before_first, register_string_hash, split_fields, string_hash
from eventide.functions.time import floor_to
from eventide.operators import ranking, windows
from eventide.operators.joins import rules_in_force
from eventide.operators.lateness import LATE_ACCEPTED, ON_TIME, TOO_LATE, tag_late
from eventide.operators.ordered import Agg, cut_busy_keys, running, segment_of, segment_of_time
from eventide.operators.routing import expand_rows, redistribute, route_first_match, split_branches
from eventide.operators.running import count_changelog, lookback, running_leader
from eventide.operators.tasks import map_with_resource
from eventide.operators.timers import periodic_counts, timer_rows
from eventide.sinks.files import write_console, write_partitioned
from eventide.sinks.values import deliver_groups, put_values, stored_values
from eventide.session import work_path
from eventide.sources.tables import read_table

# Ordered per-key scans are cut into segments of this many ms of their order
# time; global (all-key) scans into smaller ones. See eventide.operators.ordered.
# One segment is one window partition, so size them for the busiest key at the
# target volume: a key holding a third of 100 TB of week-long clicks puts about
# 3 GB into a one-minute segment, which a task sorts with spilling; all of a
# week's clicks put under 2 GB into a ten-second global segment.
KEY_SEGMENT_MS = 60_000
GLOBAL_SEGMENT_MS = 10_000

CRAWLER = "promo_crawler"


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_events")


def timed_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clicks(spark, data_dir)
    return c.where(F.col("user_name").isNotNull() & F.col("ts").isNotNull())


def _by_ts(order=("ts", "click_id")):
    return [F.col(c) for c in order]


# ---------------------------------------------------------------- projections, filters, routes


def click_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks as (click_id, user_name, url, event_time) with the epoch-ms time typed as a UTC timestamp."""
    c = clicks(spark, data_dir)
    return c.select("click_id", "user_name", "url", F.timestamp_millis("ts").alias("event_time"))


def filter_user_clicks(spark: SparkSession, data_dir: str, user: str = CRAWLER) -> DataFrame:
    """Clicks of one user, compared exactly (pushed down to the Parquet scan)."""
    c = clicks(spark, data_dir)
    return c.where(F.col("user_name") == user).select("click_id", "user_name", "url", "ts", "ingest_time")


def keyword_filter_urls(spark: SparkSession, data_dir: str, keyword: str = "home") -> DataFrame:
    """Clicks whose URL contains `keyword` as a literal, case-sensitive substring."""
    c = clicks(spark, data_dir)
    return c.where(F.col("url").contains(keyword)).select("click_id", "user_name", "url", "ts")


def expand_click_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero to two (kind, value) rows per click: the crawler gives user and URL, payers give the user."""
    c = clicks(spark, data_dir)
    return expand_rows(
        c,
        [
            (F.col("user_name") == CRAWLER, [("user", F.col("user_name")), ("url", F.col("url"))]),
            (F.col("url") == "./pay", [("user", F.col("user_name"))]),
        ],
        ["click_id"],
    )


def _branches(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clicks(spark, data_dir)
    branches = [("crawler", F.col("user_name") == CRAWLER), ("cart", F.col("url") == "./cart")]
    return split_branches(c, branches).select("branch", "click_id")


def split_clicks_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent branches 'crawler' and 'cart' plus the remainder 'rest', as (branch, click_id).

    Each branch is written to its own output (see `write_click_branches`);
    the rows are read back from there.
    """
    return write_click_branches(spark, data_dir)


def write_click_branches(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every branch of `split_clicks_by_user` to its own folder (branch=<name>) in one pass.

    Returns the written rows read back, as (branch, click_id). Without `path`
    the folder is a fresh one under the shared checkpoint folder.
    """
    path = path or work_path(spark, "click_branches")
    write_partitioned(_branches(spark, data_dir), path, ["branch"], mode="error", rebalance=False)
    return spark.read.schema("click_id bigint, branch string").parquet(path).select("branch", "click_id")


def _routes(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clicks(spark, data_dir)
    routed = route_first_match(
        c,
        [
            ("crawler", F.col("user_name") == CRAWLER),
            ("search", F.col("url").startswith("./search?")),
            ("product", F.col("url").startswith("./prod?")),
        ],
        "main",
    )
    query = F.when(F.col("route") == "search", after_first(F.col("url"), "q="))
    return routed.select("click_id", "route", query.alias("query"))


def route_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One route per click, first match wins: crawler, search (with its raw query text), product, main.

    Each route is delivered to its own output (see `write_click_routes`); the
    rows are read back from there.
    """
    return write_click_routes(spark, data_dir)


def write_click_routes(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Deliver each route of `route_clicks` to its own folder (route=<name>) in one pass; rows read back."""
    path = path or work_path(spark, "click_routes")
    write_partitioned(_routes(spark, data_dir), path, ["route"], mode="error", rebalance=False)
    return spark.read.schema("click_id bigint, query string, route string").parquet(path).select("click_id", "route", "query")


SQL_USER_URL_COUNTS = """
SELECT url, COUNT(*) AS cnt
FROM {clicks}
WHERE user_name = :user
GROUP BY url
"""


def sql_user_url_counts(spark: SparkSession, data_dir: str, user: str = CRAWLER) -> DataFrame:
    """Per-URL click counts of one user, in SQL over the clicks; the name is passed as a parameter."""
    return spark.sql(SQL_USER_URL_COUNTS, args={"user": user}, clicks=clicks(spark, data_dir))


def api_user_url_counts(spark: SparkSession, data_dir: str, user: str = CRAWLER) -> DataFrame:
    """The same counts through the DataFrame API."""
    c = clicks(spark, data_dir)
    return c.where(F.col("user_name") == user).groupBy("url").agg(F.count(F.lit(1)).alias("cnt"))


def redistribute_clicks(spark: SparkSession, data_dir: str, mode: str = "key", partitions: int | None = None) -> DataFrame:
    """Clicks placed into partitions by `mode`, values unchanged, with the partition each landed in.

    Without `partitions` there are as many as the session's shuffles have.
    """
    c = clicks(spark, data_dir)
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = redistribute(c, mode, partitions, key=F.col("click_id"))
    return placed.withColumn("partition_id", F.spark_partition_id())


def click_url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL path, query, length in code points and whether the path is './home'."""
    c = clicks(spark, data_dir).where(F.col("url").isNotNull())
    path = before_first(F.col("url"), "?")
    return c.select(
        "click_id",
        path.alias("path"),
        after_first(F.col("url"), "?").alias("query"),
        F.char_length("url").cast("int").alias("url_length"),
        (path == "./home").alias("is_home"),
    )


def click_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-second buckets (floor), click id parity and delivery delay in seconds."""
    c = clicks(spark, data_dir).where(F.col("ts").isNotNull())
    start = floor_to(F.col("ts"), 10_000)
    return c.select(
        "click_id",
        start.alias("bucket_start"),
        (start + 10_000).alias("bucket_end"),
        F.pmod(F.col("click_id"), F.lit(2)).cast("int").alias("parity"),
        ((F.unix_millis("ingest_time") - F.col("ts")) / F.lit(1000.0)).cast("double").alias("lag_ratio"),
    )


def user_name_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Java string hash of each distinct user name (also registered as SQL function string_hash)."""
    register_string_hash(spark)
    names = clicks(spark, data_dir).where(F.col("user_name").isNotNull()).select("user_name").distinct()
    return names.select("user_name", string_hash(F.col("user_name")).alias("name_hash"))


def url_query_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per '?'-separated piece of each URL (trailing empty pieces dropped) with its length."""
    c = clicks(spark, data_dir).where(F.col("url").isNotNull())
    return c.select("click_id", F.posexplode(split_fields(F.col("url"), "?")).alias("pos", "piece")).select(
        "click_id", F.col("pos").cast("int").alias("pos"), "piece", F.char_length("piece").cast("int").alias("piece_length")
    )


def task_setup_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut each click's URL at its query with a pattern that every task compiles once, and tell which task did it."""
    c = clicks(spark, data_dir).select("click_id", "url")

    def cut(query: re.Pattern, pdf: pd.DataFrame, pid: int) -> pd.DataFrame:
        return pd.DataFrame({"click_id": pdf["click_id"], "path": pdf["url"].str.replace(query, "", regex=True), "task_id": pid})

    return map_with_resource(
        c, lambda pid: re.compile(r"\?.*", re.DOTALL), cut, lambda query: None, "click_id bigint, path string, task_id int"
    )


def console_preview(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Print a labeled preview of the per-user click counts, and return its rows (the row limit is the point)."""
    counts = clicks(spark, data_dir).groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt"))
    top = ranking.global_top_n(counts, [F.col("cnt").desc(), F.col("user_name").asc_nulls_first()], rows, "row")
    path = work_path(spark, "console_preview")
    top.select(F.lit("user_counts").alias("label"), "row", "user_name", "cnt").write.parquet(path)
    preview = spark.read.parquet(path).orderBy("row")
    write_console(preview.drop("label"), "user_counts", rows)
    return preview


# ---------------------------------------------------------------- aggregates


def clicks_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user (null users form one group): clicks with a URL and all clicks."""
    c = clicks(spark, data_dir)
    return c.groupBy("user_name").agg(F.count("url").alias("url_count"), F.count(F.lit(1)).alias("row_count"))


def dedupe_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per click_id: redelivered copies are identical, so any copy is the click."""
    return clicks(spark, data_dir).dropDuplicates(["click_id"])


def approx_daily_unique_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per UTC day (relative standard deviation `rsd`)."""
    c = timed_user_clicks(spark, data_dir)
    return c.groupBy(F.date_format(F.timestamp_millis("ts"), "yyyy-MM-dd").alias("day")).agg(
        F.approx_count_distinct("user_name", rsd).cast("double").alias("approx_users")
    )


def global_top_users(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The `n` most active users overall (ties to the smaller name)."""
    c = clicks(spark, data_dir).where(F.col("user_name").isNotNull())
    counts = c.groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt"))
    top = ranking.global_top_n(counts, [F.col("cnt").desc(), F.col("user_name").asc()], n)
    return top.select(F.col("rank").cast("int"), "user_name", "cnt")


def last_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's URL of the last received click (by ingest_time, click_id)."""
    c = clicks(spark, data_dir).where(F.col("user_name").isNotNull() & F.col("url").isNotNull())
    return c.groupBy("user_name").agg(F.max_by("url", F.struct("ingest_time", "click_id")).alias("url"))


def last_url_per_user(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Write each user's last received URL into hash clicks of the store in folder `store` (a new one without it); the hash is read back.

    For a server, pass `last_urls` to `eventide.sinks.external.write_hash` with its client.
    """
    store = store or work_path(spark, "store")
    put_values(last_urls(spark, data_dir), "clicks", "user_name", "url", store)
    return stored_values(spark, store, "clicks").select(F.col("key").alias("user_name"), F.col("value").alias("url"))


def click_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, body): one document per click id, a JSON object whose single field is named by the user and holds the URL, even null."""
    c = clicks(spark, data_dir).where(F.col("user_name").isNotNull()).dropDuplicates(["click_id"])
    body = F.to_json(F.create_map("user_name", "url"), {"ignoreNullFields": "false"})
    return c.select(F.concat(F.lit("click-"), F.col("click_id").cast("string")).alias("doc_id"), body.alias("body"))


def index_click_documents(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Send the click documents to index clicks of the store in folder `store` (a new one without it); the index is read back.

    For a server, pass `click_documents` to `eventide.sinks.external.write_documents` with its client.
    """
    store = store or work_path(spark, "store")
    put_values(click_documents(spark, data_dir), "clicks", "doc_id", "body", store)
    field = F.from_json("value", "map<string, string>")
    return stored_values(spark, store, "clicks").select(
        F.substring_index("key", "-", -1).cast("bigint").alias("click_id"),
        F.col("key").alias("doc_id"),
        F.map_keys(field)[0].alias("field_name"),
        F.map_values(field)[0].alias("field_value"),
    )


# ---------------------------------------------------------------- windows and rankings


def tumble_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user in 10-second tumbling windows."""
    return windows.tumble_count(timed_user_clicks(spark, data_dir), "ts", 10_000, ["user_name"])


def hop_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per URL in 10-second windows sliding every 5 seconds."""
    c = clicks(spark, data_dir).where(F.col("url").isNotNull() & F.col("ts").isNotNull())
    return windows.hop_count(c, "ts", 10_000, 5_000, ["url"])


def cumulate_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, counts in hourly periods with ends every 30 minutes."""
    return windows.cumulate_count(timed_user_clicks(spark, data_dir), "ts", 1_800_000, 3_600_000, ["user_name"])


def window_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per 10-second window."""
    return windows.tumble_distinct(timed_user_clicks(spark, data_dir), "ts", 10_000, "user_name")


def window_views_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, distinct users and views per user in 10-second windows sliding every 2 seconds."""
    return windows.hop_distinct_stats(timed_user_clicks(spark, data_dir), "ts", 10_000, 2_000, "user_name")


def window_early_fire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per URL and 10-second window, the running count at each second plus a final count."""
    c = clicks(spark, data_dir).where(F.col("url").isNotNull() & F.col("ts").isNotNull())
    return windows.early_fire_count(c, "ts", 10_000, 1_000, ["url"])


def hop_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most viewed URLs per 10-second window sliding every 5 seconds."""
    c = clicks(spark, data_dir).where(F.col("url").isNotNull() & F.col("ts").isNotNull())
    return top_urls(c)


def top_urls(c: DataFrame, n: int = 2) -> DataFrame:
    counts = windows.hop_count(c, "ts", 10_000, 5_000, ["url"], out="views")
    top = ranking.top_n(counts, ["window_end"], [F.col("views").desc(), F.col("url").asc()], n)
    return top.select("window_start", "window_end", F.col("rank").cast("int"), "url", "views")


def tumble_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most active users per hourly window, with rank."""
    counts = windows.tumble_count(timed_user_clicks(spark, data_dir), "ts", 3_600_000, ["user_name"])
    top = ranking.top_n(counts, ["window_start"], [F.col("cnt").desc(), F.col("user_name").asc()], 2)
    return top.select("window_start", "window_end", F.col("rank").cast("int"), "user_name", "cnt")


def window_top_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two largest per-user counts in each 10-second window (users not reported)."""
    counts = windows.tumble_count(timed_user_clicks(spark, data_dir), "ts", 10_000, ["user_name"])
    top = ranking.top_n(counts, ["window_end"], [F.col("cnt").desc()], 2)
    return top.select("window_end", F.col("rank").cast("int"), "cnt")


# ---------------------------------------------------------------- running per-user state


def running_url_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running click count per URL, one row per click in (ts, click_id) order."""
    c = clicks(spark, data_dir).where(F.col("url").isNotNull() & F.col("ts").isNotNull()).select("click_id", "url", "ts")
    out = running(c, ["url"], _by_ts(), segment_of(F.col("ts"), KEY_SEGMENT_MS), [Agg("running_cnt", "count")])
    return out.select("click_id", "url", "running_cnt")


def running_max_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user in arrival order: the largest event time so far and the first row's URL."""
    c = clicks(spark, data_dir).where(F.col("user_name").isNotNull())
    out = running(
        c,
        ["user_name"],
        _by_ts(("ingest_time", "click_id")),
        segment_of_time(F.col("ingest_time"), KEY_SEGMENT_MS),
        [Agg("max_ts", "max", F.col("ts")), Agg("first_url", "first", F.col("url"))],
    )
    return out.select("click_id", "user_name", "max_ts", "first_url")


def running_min_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user in arrival order: the row holding the smallest event time so far (earlier arrival wins ties)."""
    c = timed_user_clicks(spark, data_dir)
    holder = F.struct(F.col("ts").alias("ts"), "ingest_time", "click_id", "url")
    out = running(
        c,
        ["user_name"],
        _by_ts(("ingest_time", "click_id")),
        segment_of_time(F.col("ingest_time"), KEY_SEGMENT_MS),
        [Agg("_holder", "min_struct", holder)],
    )
    return out.select(
        "click_id", "user_name",
        F.col("_holder.click_id").alias("holder_click_id"), F.col("_holder.ts").alias("holder_ts"), F.col("_holder.url").alias("holder_url"),
    )


def running_visit_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user in event order: visits so far, the first URL, and the latest time."""
    c = timed_user_clicks(spark, data_dir)
    out = running(
        c, ["user_name"], _by_ts(), segment_of(F.col("ts"), KEY_SEGMENT_MS),
        [Agg("visits", "count"), Agg("first_url", "first", F.col("url"))],
    )
    return out.select("click_id", "user_name", "visits", "first_url", F.col("ts").alias("latest_ts"))


def running_leader_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each click, the most active user so far (the most recently updated wins ties)."""
    c = timed_user_clicks(spark, data_dir).select("click_id", "user_name", "ts")
    out = running_leader(
        c, "user_name", "ts", "click_id",
        segment_of(F.col("ts"), KEY_SEGMENT_MS), segment_of(F.col("ts"), GLOBAL_SEGMENT_MS),
    )
    return out.select("click_id", "leader", "leader_cnt")


def count_changelog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog of the per-user click count: +I, then -U/+U per later click."""
    c = timed_user_clicks(spark, data_dir).select("click_id", "user_name", "ts")
    counted = running(c, ["user_name"], _by_ts(), segment_of(F.col("ts"), KEY_SEGMENT_MS), [Agg("_n", "count")])
    return count_changelog(counted, "_n", ["click_id", "user_name"]).select("click_id", "op", "user_name", "cnt")


def every_fifth_average(spark: SparkSession, data_dir: str, every: int = 5) -> DataFrame:
    """On every fifth click of a user, the truncated mean time of all its clicks so far (exact sums)."""
    c = timed_user_clicks(spark, data_dir).select("click_id", "user_name", "ts")
    out = running(
        c, ["user_name"], _by_ts(), segment_of(F.col("ts"), KEY_SEGMENT_MS),
        [Agg("n", "count"), Agg("_sum", "sum", F.col("ts").cast("decimal(38,0)"))],
    )
    return out.where(F.col("n") % every == 0).select(
        "user_name", "click_id", "n", F.expr("_sum div n").cast("bigint").alias("avg_ts")
    )


def moving_average_ts(spark: SparkSession, data_dir: str, rows: int = 3) -> DataFrame:
    """Per user, the truncated mean time of the current and up to three preceding clicks."""
    c = timed_user_clicks(spark, data_dir).select("click_id", "user_name", "ts")

    def build(d, w):
        frame = w.rowsBetween(-rows, 0)
        return d.withColumn("_s", F.sum(F.col("ts").cast("decimal(38,0)")).over(frame)).withColumn("_n", F.count(F.lit(1)).over(frame))

    out = lookback(c, ["user_name"], ["ts", "click_id"], segment_of(F.col("ts"), KEY_SEGMENT_MS), rows, build)
    return out.select("click_id", "user_name", F.expr("_s div _n").cast("bigint").alias("avg_ts"))


def expiring_last_click(spark: SparkSession, data_dir: str, ttl: int = 3_600_000) -> DataFrame:
    """Per click, the user's previous click, forgotten when more than `ttl` ms older."""
    c = timed_user_clicks(spark, data_dir).select("click_id", "user_name", "url", "ts")
    out = running(
        c, ["user_name"], _by_ts(), segment_of(F.col("ts"), KEY_SEGMENT_MS),
        [Agg("_pu", "prev", F.col("url")), Agg("_pt", "prev", F.col("ts"))],
    )
    fresh = F.col("_pt").isNotNull() & (F.col("ts") - F.col("_pt") <= ttl)
    return out.select(
        "click_id", "user_name", F.when(fresh, F.col("_pu")).alias("last_url"), F.when(fresh, F.col("_pt")).alias("last_ts")
    )


def running_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click, the user's keyed state: previous click, history size, per-URL count, first URL, visits.

    Redelivered copies count, each as a click of its own. They are equal in time
    and id, so the scan of the user orders them by their count per URL, for both
    counts to advance together.
    """
    c = timed_user_clicks(spark, data_dir).select("click_id", "user_name", "url", "ts")
    rows = cut_busy_keys(c, ["user_name"], segment_of(F.col("ts"), KEY_SEGMENT_MS), c)
    keyed = rows.withColumn("_un", F.col("url").isNull()).withColumn("_uv", F.coalesce(F.col("url"), F.lit("")))
    per_url = running(keyed, ["user_name", "_un", "_uv"], _by_ts(), "segment", [Agg("url_count", "count")])
    per_user = running(
        per_url, ["user_name"], [*_by_ts(), F.col("url_count")], "segment",
        [Agg("visits", "count"), Agg("first_url", "first", F.col("url")),
         Agg("prev_url", "prev", F.col("url")), Agg("prev_ts", "prev", F.col("ts"))],
    )
    return per_user.select(
        "click_id", "user_name", "prev_url", "prev_ts", (F.col("visits") - 1).alias("history_len"),
        "url_count", "first_url", F.col("ts").alias("latest_ts"), "visits",
    )


def dynamic_rule_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks whose previous and current URLs equal the action pair of the rule in force at the click."""
    c = timed_user_clicks(spark, data_dir).select("click_id", "user_name", "url", "ts")
    pairs = running(
        c, ["user_name"], _by_ts(), segment_of(F.col("ts"), KEY_SEGMENT_MS),
        [Agg("_prev_url", "prev", F.col("url")), Agg("prev_click_id", "prev", F.col("click_id"))],
    )
    pairs = pairs.where(F.col("prev_click_id").isNotNull())
    rules = read_table(spark, data_dir, "action_rules")
    actions = [("_prev_url", "action1"), ("url", "action2")]
    joined = rules_in_force(pairs, F.timestamp_millis("ts"), rules, "effective_from", "rule_id", actions)
    return joined.select("click_id", "user_name", "prev_click_id", "rule_id")


# ---------------------------------------------------------------- timers and late data


def event_time_timers(spark: SparkSession, data_dir: str, delay: int = 10_000) -> DataFrame:
    """An arrival row per click and a due row per distinct (user, ts + delay)."""
    c = timed_user_clicks(spark, data_dir).select("user_name", "click_id", "ts")
    return timer_rows(c, "user_name", "ts", F.lit(delay), "click_id", "at_ts").select("user_name", "kind", "click_id", "at_ts")


def processing_time_timers(spark: SparkSession, data_dir: str, delay_seconds: int = 10) -> DataFrame:
    """An arrival row per click at its receive time and a due row per distinct (user, receive time + delay)."""
    c = clicks(spark, data_dir).where(F.col("user_name").isNotNull()).select("user_name", "click_id", "ingest_time")
    return timer_rows(c, "user_name", "ingest_time", F.expr(f"INTERVAL {delay_seconds} SECONDS"), "click_id", "at_time").select(
        "user_name", "kind", "click_id", "at_time"
    )


def periodic_user_counts(spark: SparkSession, data_dir: str, period: int = 10_000) -> DataFrame:
    """Per user, timers armed by the first click while none is armed, reporting lifetime counts."""
    c = timed_user_clicks(spark, data_dir)
    return periodic_counts(c, "user_name", "ts", "click_id", period)


def _arrival_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clicks(spark, data_dir).where(F.col("ts").isNotNull()).select("click_id", "url", "ts", "ingest_time")
    return tag_late(
        c, "ts", [F.col("ingest_time"), F.col("click_id")], segment_of_time(F.col("ingest_time"), GLOBAL_SEGMENT_MS),
        size=10_000, delay=2_000, lateness=60_000,
    )


def tag_late_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click tagged on_time, late_accepted or too_late for its 10-second window.

    The tagged clicks are written once, partitioned by tag, so tag=too_late
    is the side output of clicks too late for their window; the rows are read
    back from there.
    """
    tagged = _arrival_tagged(spark, data_dir).select("click_id", F.timestamp_millis("_ws").alias("window_start"), "tag")
    path = work_path(spark, "tagged_clicks")
    write_partitioned(tagged, path, ["tag"], mode="overwrite", rebalance=False)
    return spark.read.schema("click_id bigint, window_start timestamp, tag string").parquet(path)


def too_late_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side output of `tag_late_clicks`: clicks too late for their window (one partition read back)."""
    return tag_late_clicks(spark, data_dir).where(F.col("tag") == TOO_LATE)


def late_tolerant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per URL and 10-second window including accepted late clicks; too-late clicks set aside.

    The tagged clicks are written once by tag (tag=too_late is the side
    output). The counts that each window emits are written from the other two
    tags; the result is the last one of every window.
    """
    root = work_path(spark, "late_tolerant_clicks")
    tagged = _arrival_tagged(spark, data_dir).where(F.col("url").isNotNull()).select("click_id", "url", "ingest_time", "_ws", "tag")
    write_partitioned(tagged, f"{root}/clicks", ["tag"], mode="overwrite", rebalance=False)
    kept = spark.read.schema(tagged.schema).parquet(f"{root}/clicks").where(F.col("tag") != TOO_LATE)
    updates = _window_updates(kept)
    updates.write.parquet(f"{root}/updates")
    emitted = spark.read.schema(updates.schema).parquet(f"{root}/updates")
    return emitted.groupBy("url", "window_start", "window_end").agg(F.max("cnt").alias("cnt"))


def late_window_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts that late-tolerant 10-second windows per URL emit: url, window_start, window_end, kind, click_id, cnt."""
    return _window_updates(_arrival_tagged(spark, data_dir).where(F.col("url").isNotNull() & (F.col("tag") != TOO_LATE)))


def _window_updates(tagged: DataFrame) -> DataFrame:
    """The counts of each window, one at its close and a corrected one for every late click.

    At its close (the watermark passes its end) a window emits the count of
    its on-time clicks (kind 'close'); every accepted late click then emits the
    corrected count (kind 'late', with its click_id). On-time clicks all arrive
    before the close, so the n-th late click's count is the on-time count plus n.
    A window without on-time clicks emits nothing at its close.
    """
    on_time = tagged.where(F.col("tag") == ON_TIME).groupBy("url", "_ws").agg(F.count(F.lit(1)).alias("_on"))
    closes = on_time.select("url", "_ws", F.lit("close").alias("kind"), F.lit(None).cast("bigint").alias("click_id"), F.col("_on").alias("cnt"))
    arrival = Window.partitionBy("url", "_ws").orderBy("ingest_time", "click_id")
    late = (
        tagged.where(F.col("tag") == LATE_ACCEPTED)
        .join(on_time, ["url", "_ws"], "left")
        .select(
            "url", "_ws", F.lit("late").alias("kind"), "click_id",
            (F.coalesce(F.col("_on"), F.lit(0)) + F.row_number().over(arrival)).alias("cnt"),
        )
    )
    return closes.unionByName(late).select(
        "url", F.timestamp_millis("_ws").alias("window_start"), F.timestamp_millis(F.col("_ws") + 10_000).alias("window_end"),
        "kind", "click_id", F.col("cnt").cast("bigint").alias("cnt"),
    )


# ---------------------------------------------------------------- table writes


def write_click_partitions(spark: SparkSession, data_dir: str, rerun_day: str = "2026-03-05") -> DataFrame:
    """Write clicks partitioned by UTC day and hour, then rerun one day (deduplicated) with dynamic overwrite."""
    from eventide.sinks.files import overwrite_partitions

    c = clicks(spark, data_dir).where(F.col("ts").isNotNull())
    et = F.timestamp_millis("ts")
    rows = c.select("click_id", "user_name", "url", "ts", F.date_format(et, "yyyy-MM-dd").alias("dt"), F.date_format(et, "HH").alias("hr"))
    path = work_path(spark, "click_partitions")
    write_partitioned(rows, path, ["dt", "hr"])
    rerun = rows.where(F.col("dt") == rerun_day).dropDuplicates(["click_id"])
    overwrite_partitions(rerun, path, ["dt", "hr"])
    schema = "click_id bigint, user_name string, url string, ts bigint, dt string, hr string"
    return spark.read.schema(schema).parquet(path).select("click_id", "user_name", "url", "ts", "dt", "hr")


def write_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clicks as Event{...} text lines into part files, and read the lines back."""
    from eventide.functions.time import event_text
    from eventide.sinks.files import write_lines
    from eventide.sources.lines import read_lines

    c = clicks(spark, data_dir).where(F.col("ts").isNotNull())
    lines = c.select(event_text(F.col("user_name"), F.col("url"), F.col("ts")).alias("line"))
    path = work_path(spark, "click_lines")
    write_lines(lines, "line", path, max_records_per_file=100_000)
    return read_lines(spark, path).withColumnRenamed("value", "line")


def write_json_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-user counts of clicks with a URL as JSON lines (nulls kept) and read them back."""
    from eventide.sinks.files import write_json

    counts = clicks(spark, data_dir).groupBy("user_name").agg(F.count("url").alias("cnt"))
    path = work_path(spark, "user_counts_json")
    write_json(counts, path)
    return spark.read.schema("user_name string, cnt bigint").json(path)


def csv_click_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks (user_name, url, ts) written as a headerless CSV table and read back typed, with a status.

    The text format keeps no outer blanks: fields are trimmed when read, so a
    name's trailing blank does not survive it, and empty fields read as null.
    """
    from eventide.sinks.files import write_csv
    from eventide.sources.csv import read_csv_table
    from eventide.sources.schemas import CLICK_LINE

    path = work_path(spark, "click_csv")
    write_csv(clicks(spark, data_dir).select("user_name", "url", "ts"), path)
    return read_csv_table(spark, path, CLICK_LINE)


def dedupe_clicks_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the de-duplicated clicks to a table and read it back."""
    path = work_path(spark, "clicks_deduped")
    dedupe_clicks(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def buffered_delivery(spark: SparkSession, data_dir: str, group_size: int = 10, target: str | None = None) -> DataFrame:
    """Deliver every click in groups of ten (partial groups flushed) to folder `target` (a new one without it), and read them back.

    One row per delivered click with its group id (batch, partition, group),
    position and group size. For a server, see `eventide.sinks.external.deliver_in_groups`.
    """
    folder = target or work_path(spark, "deliveries")
    deliver_groups(clicks(spark, data_dir).select("click_id", "user_name", "url", "ts"), group_size, folder)
    groups = spark.read.parquet(folder).withColumn("group_size", F.size("rows"))
    rows = groups.select(F.col("batch_id").cast("bigint"), "partition_id", "group_no", "group_size", F.posexplode("rows").alias("position", "row"))
    return rows.select("row.*", "batch_id", "partition_id", "group_no", "position", "group_size")
