"""Jobs over orders, payment notices and clicks: stream joins, reconciliation and
order payment deadlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import floor_to
from eventide.operators.joins import interval_join, window_cogroup, window_join
from eventide.operators.patterns import next_match
from eventide.operators.reconcile import reconcile
from eventide.operators.ordered import Agg, running, segment_of
from eventide.plans.clicks import KEY_SEGMENT_MS, dedupe_clicks, timed_user_clicks
from eventide.sources.tables import read_table

PAY_DEADLINE_MS = 900_000


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events")


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_logs")


def order_creates(spark: SparkSession, data_dir: str) -> DataFrame:
    o = orders(spark, data_dir)
    return o.where((F.col("event_type") == "create") & F.col("ts").isNotNull())


def window_join_orders_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order creation paired with every click of its user in the same 5-second window."""
    o = order_creates(spark, data_dir).select("event_id", "user_id", "order_id", F.col("ts").alias("o_ts"))
    c = timed_user_clicks(spark, data_dir).select("click_id", "user_name", F.col("ts").alias("c_ts"))
    j = window_join(o, c, "user_id", "user_name", "o_ts", "c_ts", 5_000)
    return j.select("user_id", F.timestamp_millis("_ws").alias("window_start"), "event_id", "order_id", "click_id")


def interval_join_orders_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order creation paired with its user's clicks from 5 s before to 10 s after it."""
    o = order_creates(spark, data_dir).select("event_id", "order_id", "user_id", F.col("ts").alias("order_ts"))
    c = timed_user_clicks(spark, data_dir).select("click_id", "user_name", F.col("ts").alias("click_ts"))
    j = interval_join(o, c, "user_id", "user_name", "order_ts", "click_ts", -5_000, 10_000)
    return j.select("event_id", "order_id", "user_id", "order_ts", "click_id", "click_ts")


def window_cogroup_orders_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and 5-second window, the ascending order-creation ids and click ids."""
    o = order_creates(spark, data_dir)
    c = timed_user_clicks(spark, data_dir)
    return window_cogroup(o, c, "user_id", "user_name", "ts", "ts", "event_id", "click_id", 5_000, "user_id", "order_event_ids", "click_ids")


def order_payment_history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order event with every payment notice of the same order (unbounded inner join)."""
    o = orders(spark, data_dir).select("event_id", "order_id", "event_type")
    p = payments(spark, data_dir).select("pay_id", "order_id", "source")
    return o.join(p, "order_id", "inner").select("event_id", "pay_id", "order_id", "event_type", "source")


def co_map_orders_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events and payment notices mapped to one record (kind, id, order_id, ts, label)."""
    o = orders(spark, data_dir).select(
        F.lit("order").alias("kind"), F.col("event_id").alias("id"), "order_id", "ts", F.col("event_type").alias("label")
    )
    label = F.when(F.col("status").isNotNull(), F.concat_ws(":", "source", "status")).otherwise(F.col("source"))
    p = payments(spark, data_dir).select(F.lit("payment").alias("kind"), F.col("pay_id").alias("id"), "order_id", "ts", label.alias("label"))
    return o.unionByName(p)


def reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    p = payments(spark, data_dir).where(F.col("ts").isNotNull())
    return reconcile(p, "order_id", "source", "ts", "pay_id", 5_000, "app", "app_only", "provider_only")


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment notice with its outcome (matched, app_only, provider_only) and matched partner."""
    return reconciled(spark, data_dir).select("pay_id", "order_id", "source", "outcome", "partner_pay_id")


def reconcile_summary_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices per hour (of their own time), source and outcome."""
    r = reconciled(spark, data_dir)
    return r.groupBy(floor_to(F.col("ts"), 3_600_000).alias("_h"), "source", "outcome").agg(F.count(F.lit(1)).alias("cnt")).select(
        F.timestamp_millis("_h").alias("hour_start"), "source", "outcome", "cnt"
    )


def _creates_with_next_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    o = orders(spark, data_dir).where(F.col("ts").isNotNull())
    return next_match(
        o, "order_id", ["ts", "event_id"], F.col("event_type") == "create", F.col("event_type") == "pay", ["event_id", "ts"]
    )


def order_paid_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creations paired with the first later payment of the order when it comes within 15 minutes."""
    m = _creates_with_next_pay(spark, data_dir)
    paid = F.col("_next").isNotNull() & (F.col("_next.ts") - F.col("ts") < PAY_DEADLINE_MS)
    return m.where(paid).select(
        "order_id", "user_id", F.col("event_id").alias("create_id"), F.col("_next.event_id").alias("pay_id"),
        F.col("ts").alias("create_ts"), F.col("_next.ts").alias("pay_ts"),
    )


def order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creations with no payment within 15 minutes, with their deadline."""
    m = _creates_with_next_pay(spark, data_dir)
    late = F.col("_next").isNull() | (F.col("_next.ts") - F.col("ts") >= PAY_DEADLINE_MS)
    return m.where(late).select(
        "order_id", "user_id", F.col("event_id").alias("create_id"), F.col("ts").alias("create_ts"),
        (F.col("ts") + PAY_DEADLINE_MS).alias("due_ts"),
    )


def order_last_touch(spark: SparkSession, data_dir: str, within_ms: int = 86_400_000) -> DataFrame:
    """Each order with the click its buyer made last before it, at most `within_ms` earlier, and whether it was paid in time.

    Clicks and orders of a user are one sequence, in which the latest click so
    far is carried along. So no order meets more than one click, however busy
    its buyer.
    """
    creates = _creates_with_next_pay(spark, data_dir)
    paid = F.coalesce(F.col("_next.ts") - F.col("ts") < PAY_DEADLINE_MS, F.lit(False))
    first = creates.groupBy("order_id").agg(F.min_by(F.struct("user_id", "ts", paid.alias("paid")), F.struct("ts", "event_id")).alias("first"))
    placed = first.select("order_id", "first.*", F.lit(1).alias("kind"))
    clicks = dedupe_clicks(spark, data_dir).where("user_name is not null and url is not null and ts is not null")
    clicks = clicks.select(F.col("user_name").alias("user_id"), "ts", F.lit(0).alias("kind"), F.struct("ts", "click_id", "url").alias("click"))
    together = placed.unionByName(clicks, allowMissingColumns=True)
    order = [F.col("ts"), F.col("kind")]
    carried = running(together, ["user_id"], order, segment_of(F.col("ts"), KEY_SEGMENT_MS), [Agg("touch", "max_struct", F.col("click"))])
    gap = F.col("ts") - F.col("touch.ts")
    touch = [F.when(gap <= within_ms, c).alias(name) for name, c in (("click_id", F.col("touch.click_id")), ("url", F.col("touch.url")), ("gap_ms", gap))]
    return carried.where("kind = 1").select("order_id", "user_id", F.col("ts").alias("created_ts"), *touch, "paid")


def order_payment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the time it was paid, the time the provider confirmed it, and what that says."""
    o = orders(spark, data_dir).where("ts is not null").groupBy("order_id").agg(
        F.min_by("user_id", F.struct("ts", "event_id")).alias("user_id"), F.min(F.when(F.col("event_type") == "pay", F.col("ts"))).alias("paid_ts")
    )
    success = (F.col("source") == "provider") & (F.lower("status") == "success")
    p = payments(spark, data_dir).where("ts is not null").groupBy("order_id").agg(F.min(F.when(success, F.col("ts"))).alias("confirmed_ts"))
    paid, confirmed = F.col("paid_ts").isNotNull(), F.col("confirmed_ts").isNotNull()
    verdict = F.when(paid & confirmed, "settled").when(paid, "unconfirmed").when(confirmed, "unrecorded").otherwise("open")
    return o.join(p, "order_id", "full").select("order_id", "user_id", "paid_ts", "confirmed_ts", verdict.alias("verdict"))
