"""Jobs that run as Structured Streaming queries over a table replayed as a stream.

Each runs its query to the end of the available input (`availableNow`) with
a checkpoint under the shared checkpoint folder, then reads the sink table.
Run against a topic source and a processing-time trigger, the same queries
run continuously and resume from their checkpoints after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.changes import OTHER_TOPIC, USER_TOPIC
from eventide.plans.gifts import TOTALS_SCHEMA, gift_documents
from eventide.plans.phones import first_visits, number_new_phones
from eventide.session import work_path
from eventide.sinks.topics import TopicFolder
from eventide.sinks.values import put_values
from eventide.sources.schemas import CHANGE_RECORDS, CLICK_EVENTS, CLICK_FEED, GIFT_RECORDS, LOGIN_EVENTS, PAYMENT_FEED, PHONE_STAYS
from eventide.sources.tables import read_table
from eventide.streaming import counts, incidents, jobs, payments, rules
from eventide.streaming.carried import written_so_far
from eventide.streaming.sources import stream_table_file


def stream_click_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the click topic into a typed click table, exactly once; dirty lines quarantined."""
    root = work_path(spark, "stream_click_feed")
    source = stream_table_file(spark, data_dir, "click_feed", CLICK_FEED)
    for q in jobs.ingest_click_feed(source, f"{root}/clicks", f"{root}/quarantine", f"{root}/_checkpoints", available_now=True):
        q.awaitTermination()
    return spark.read.schema("msg_offset bigint, shard int, user_name string, url string, ts bigint, arrival timestamp").parquet(f"{root}/clicks")


def city_distinct_phones(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """New phones per city numbered in first-visit order; the stream keeps each phone's first visit for good.

    State and table are in folder `target` (a new one without it), from where a later run goes on.
    """
    root = target or work_path(spark, "city_phones")
    source = stream_table_file(spark, data_dir, "phone_stays", PHONE_STAYS)
    jobs.track_new_phones(source, f"{root}/phones", f"{root}/_checkpoint", available_now=True).awaitTermination()
    return number_new_phones(first_visits(spark.read.schema(PHONE_STAYS).parquet(f"{root}/phones")))


def cdc_route(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish change records to topics dwd_user_info and dwd_other, text unchanged; others are quarantined as dirty.

    Topics, quarantine and offsets are in folder `target` (a new one without
    it), from where a later run goes on. All outputs are read back.
    """
    root = target or work_path(spark, "cdc_route")
    topics = TopicFolder(f"{root}/topics")
    source = stream_table_file(spark, data_dir, "change_records", CHANGE_RECORDS)
    jobs.route_change_records(
        source, lambda messages, batch_id: topics.publish(messages), f"{root}/quarantine", f"{root}/_checkpoint", available_now=True
    ).awaitTermination()
    sent = topics.messages(spark, USER_TOPIC, OTHER_TOPIC).select(F.col("key").cast("bigint").alias("msg_offset"), F.col("topic").alias("route"), "value")
    dirty = spark.read.schema("msg_offset bigint, value string").parquet(f"{root}/quarantine")
    return sent.unionByName(dirty.select("msg_offset", F.lit("dirty").alias("route"), "value"))


def dedupe_clicks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks de-duplicated by click_id over the stream, into a table."""
    root = work_path(spark, "dedupe_stream")
    source = stream_table_file(spark, data_dir, "click_events", CLICK_EVENTS)
    jobs.dedupe_clicks(source, f"{root}/clicks", f"{root}/_checkpoint", available_now=True).awaitTermination()
    return spark.read.schema(CLICK_EVENTS).parquet(f"{root}/clicks")


def global_top_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running top-two users after the whole input has streamed through."""
    root = work_path(spark, "top_users_stream")
    source = stream_table_file(spark, data_dir, "click_events", CLICK_EVENTS)
    jobs.running_top_users(source, f"{root}/top", f"{root}/_checkpoint", available_now=True).awaitTermination()
    return jobs.latest_top_users(spark, f"{root}/top")


def login_attack_incidents(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Each run of three or more failed logins of a user, and whether a success ended it.

    Alerts, incidents and open runs are in folder `target` (a new one without it), from where a later run goes on.
    """
    root = target or work_path(spark, "login_incidents")
    incidents.watch_logins(stream_table_file(spark, data_dir, "login_events", LOGIN_EVENTS), root, available_now=True).awaitTermination()
    return incidents.all_incidents(spark, root)


def reconcile_payments_stream(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Each accepted payment notice with its outcome and the time at which that was certain.

    Outcomes, notices set aside and open ones are in folder `target` (a new one without it), from where a later run goes on.
    """
    root = target or work_path(spark, "reconciled_feed")
    payments.reconcile_feed(stream_table_file(spark, data_dir, "payment_feed", PAYMENT_FEED), root, available_now=True).awaitTermination()
    return payments.all_outcomes(spark, root)


def rule_match_outcomes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Each click that completes the action pair of the rule in force, and the payment that followed within 15 minutes.

    Outcomes, clicks set aside and open rows are in folder `target` (a new one without it), from where a later run goes on.
    """
    root = target or work_path(spark, "rule_matches")
    current = lambda: read_table(spark, data_dir, "action_rules")
    rules.match_rules(stream_table_file(spark, data_dir, "click_events", CLICK_EVENTS), current, root, available_now=True).awaitTermination()
    return rules.all_outcomes(spark, current(), root)


def gift_window_totals(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Gift totals per host, fan and 10-minute window, each indexed as a document, kept current by a stream.

    See `index_gift_totals` for what is in folder `target` (a new one without it).
    """
    return index_gift_totals(stream_table_file(spark, data_dir, "gift_records", GIFT_RECORDS), target or work_path(spark, "gift_window_totals"))


def index_gift_totals(gifts: DataFrame, root: str) -> DataFrame:
    """Follow a stream of gifts to its present end and return the totals so far.

    No gift is late: a total that changes replaces its document. Totals, index
    gifts, dirty rows and checkpoint are in folder `root`, from where a later
    run goes on.
    """
    spark = gifts.sparkSession

    def index(totals: DataFrame, batch_id: int) -> None:
        path = f"{root}/totals/batch_id={batch_id}"
        totals.write.mode("overwrite").parquet(path)
        put_values(gift_documents(totals.sparkSession.read.schema(TOTALS_SCHEMA).parquet(path)), "gifts", "doc_id", "body", f"{root}/index")

    for query in jobs.gift_window_totals(gifts, index, f"{root}/dirty", f"{root}/_checkpoints", delay=None, available_now=True):
        query.awaitTermination()
    changed = spark.read.schema(TOTALS_SCHEMA + ", batch_id bigint").parquet(f"{root}/totals")
    last = changed.groupBy("host_id", "fans_id", "window_end", "doc_id").agg(F.max_by("gift_count", "batch_id").alias("gift_count"))
    return last.select("host_id", "fans_id", "window_end", "gift_count", "doc_id")


def early_url_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per URL and 10-second window at each of its seconds and at its end, reported while the stream runs."""
    root = work_path(spark, "early_url_counts")
    counts.early_counts(stream_table_file(spark, data_dir, "click_events", CLICK_EVENTS), root, available_now=True).awaitTermination()
    return counts.all_early_counts(spark, root)


def count_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changelog of each user's number of clicks, written as the clicks arrive."""
    root = work_path(spark, "count_changes")
    counts.count_changes(stream_table_file(spark, data_dir, "click_events", CLICK_EVENTS), root, available_now=True).awaitTermination()
    return written_so_far(spark, root, "changes", counts.CHANGES)
