"""Payment notices reconciled as they arrive, for all orders at once.

A notice comes at most `lateness` after its own time. So when a micro-batch has
notices that arrived at a time A, no later one is of before A - lateness: all
notices before that time are known and can be reconciled in order. Of each order
only the last of them may still wait for a partner. It stays open, as do the
notices after that time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.reconcile import reconcile
from eventide.streaming.carried import OPEN, Write, run_carrying, still_open, written_so_far

NOTICES = "pay_id bigint, order_id string, source string, ts bigint"
OUTCOMES = "pay_id bigint, order_id string, source string, outcome string, partner_pay_id bigint, decided_ts bigint"
TOLERANCE_MS, LATENESS_MS = 5_000, 60_000


def _outcomes(notices: DataFrame, tolerance: int) -> DataFrame:
    """Outcome and time of decision of each notice; `last` tells the last one of its order."""
    found = reconcile(notices, "order_id", "source", "ts", "pay_id", tolerance, "app", "app_only", "provider_only")
    in_order = Window.partitionBy("order_id").orderBy("ts", "pay_id")
    next_id, next_ts = (F.lead(c).over(in_order) for c in ("pay_id", "ts"))
    decided = F.when(F.col("partner_pay_id").isNull(), F.col("ts") + tolerance).when(F.col("partner_pay_id") == next_id, next_ts)
    return found.withColumn("decided_ts", F.coalesce(decided, "ts")).withColumn("last", next_id.isNull())


def reconciliation_step(tolerance: int, lateness: int) -> Callable[[DataFrame, DataFrame, Write], None]:
    def step(feed: DataFrame, before: DataFrame, write: Write) -> None:
        arrived = F.unix_millis("arrival")
        timely = F.col("source").isin("app", "provider") & (F.timestamp_millis("ts") <= F.col("arrival")) & (
            F.timestamp_millis(F.col("ts") + lateness) >= F.col("arrival")
        )
        accepted = F.coalesce(timely, F.lit(False))
        known_until = (feed.agg(F.max(arrived)).first()[0] or 0) - lateness
        known = before.unionByName(feed.where(accepted).select(before.columns))
        settled = _outcomes(known.where(F.col("ts") < known_until), tolerance)
        waits = F.col("last") & F.col("partner_pay_id").isNull() & (F.col("decided_ts") >= known_until)
        write("outcomes", settled.where(~waits).select("pay_id", "order_id", "source", "outcome", "partner_pay_id", "decided_ts"))
        write("set_aside", feed.where(~accepted))
        write(OPEN, known.where(F.col("ts") >= known_until).unionByName(settled.where(waits).select(before.columns)))

    return step


def reconcile_feed(
    feed: DataFrame, folder: str, tolerance: int = TOLERANCE_MS, lateness: int = LATENESS_MS, available_now: bool = False
) -> StreamingQuery:
    """Reconcile the notices of a stream that come in order of arrival.

    Table `outcomes` in `folder` gets matches, and notices without a partner
    once their deadline (`tolerance` ms after their time) has passed. Notices of
    another source, without a time, with one after their arrival or more than
    `lateness` ms before it go to `set_aside`.
    """
    return run_carrying(feed, reconciliation_step(tolerance, lateness), NOTICES, folder, available_now)


def all_outcomes(spark: SparkSession, folder: str, tolerance: int = TOLERANCE_MS) -> DataFrame:
    """The outcome of every accepted notice once the stream has come to its end, which closes all deadlines."""
    rest = _outcomes(still_open(spark, folder, NOTICES), tolerance)
    found = written_so_far(spark, folder, "outcomes", OUTCOMES)
    return found.unionByName(rest.select(found.columns))
