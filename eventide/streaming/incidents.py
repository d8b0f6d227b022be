"""Runs of failed logins as incidents: an alert at the third failure, a report when the run ends.

Within a micro-batch, a user's runs are told apart by counting the other logins
before them. The first of them goes on from the run that the last micro-batch
left open. Counts are kept per address, so that a run's distinct addresses stay
exact however many micro-batches it spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.ordered import Agg, running, segment_of
from eventide.streaming.carried import OPEN, Write, run_carrying, still_open, written_so_far

LOGIN = "struct<ts: bigint, login_id: bigint>"
OPEN_RUNS = f"user_id string, ip string, fails bigint, first {LOGIN}, third {LOGIN}, last_ts bigint"
INCIDENTS = (
    "user_id string, first_id bigint, alert_id bigint, first_ts bigint, alert_ts bigint, last_ts bigint, "
    "fails bigint, ips bigint, broken_in boolean"
)
ALERT_AT = 3
#: A busy user's logins are put in order in segments of a minute.
SEGMENT_MS = 60_000


def follow_runs(logins: DataFrame, before: DataFrame, write: Write) -> None:
    """Write the alerts, the incidents that ended and the runs still open after a micro-batch, given the runs open before it."""
    order, segment = [F.col("ts"), F.col("login_id")], segment_of(F.col("ts"), SEGMENT_MS)
    failed = F.col("event_type") == "fail"
    timed = logins.where("ts is not null")
    counted = running(timed, ["user_id"], order, segment, [Agg("others", "sum", F.when(failed, 0).otherwise(1))])
    # the login that ends a run belongs to it
    runs = write("logins", counted.withColumn("run", F.col("others") - F.when(failed, 0).otherwise(1)))
    fails = running(runs.where(failed), ["user_id", "run"], order, segment, [Agg("place", "count")])
    earlier = before.groupBy("user_id").agg(F.sum("fails").alias("earlier")).withColumn("run", F.lit(0))
    place = F.col("place") + F.coalesce("earlier", F.lit(0))
    login = F.struct("ts", "login_id")
    new = fails.join(earlier, ["user_id", "run"], "left").groupBy("user_id", "run", "ip").agg(
        F.count("*").alias("fails"),
        F.min(F.when(place == 1, login)).alias("first"),
        F.min(F.when(place == ALERT_AT, login)).alias("third"),
        F.max("ts").alias("last_ts"),
    )
    both = new.withColumn("alert", F.col("third")).unionByName(before.withColumn("run", F.lit(0)), allowMissingColumns=True)
    smallest = [F.min(c).alias(c) for c in ("first", "third", "alert")]
    per_ip = both.groupBy("user_id", "run", "ip").agg(F.sum("fails").alias("fails"), *smallest, F.max("last_ts").alias("last_ts"))
    ends = runs.where(~failed).select("user_id", "run", (F.col("event_type") == "success").alias("broken_in"))
    per_ip = write("runs", per_ip.join(ends, ["user_id", "run"], "left"))
    write("alerts", per_ip.where("alert is not null").select("user_id", F.col("alert.login_id").alias("alert_id"), F.col("alert.ts").alias("alert_ts")))
    write("incidents", _incidents(per_ip.where("broken_in is not null")))
    write(OPEN, per_ip.where("broken_in is null").select(before.columns))


def _incidents(per_ip: DataFrame) -> DataFrame:
    """One row per run with enough failures, from its rows per address."""
    runs = per_ip.groupBy("user_id", "run", "broken_in").agg(
        F.min("first").alias("first"),
        F.min("third").alias("third"),
        F.max("last_ts").alias("last_ts"),
        F.sum("fails").alias("fails"),
        F.count("ip").alias("ips"),
    )
    return runs.where(F.col("third").isNotNull()).select(
        "user_id",
        F.col("first.login_id").alias("first_id"),
        F.col("third.login_id").alias("alert_id"),
        F.col("first.ts").alias("first_ts"),
        F.col("third.ts").alias("alert_ts"),
        "last_ts",
        "fails",
        "ips",
        "broken_in",
    )


def watch_logins(logins: DataFrame, folder: str, available_now: bool = False) -> StreamingQuery:
    """Follow the logins of a stream that come in order of (ts, login_id); tables alerts and incidents are in `folder`."""
    return run_carrying(logins, follow_runs, OPEN_RUNS, folder, available_now)


def all_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Every incident once the stream has come to its end, which ends the runs still open."""
    unended = still_open(spark, folder, OPEN_RUNS).withColumns({"run": F.lit(0), "broken_in": F.lit(False)})
    return written_so_far(spark, folder, "incidents", INCIDENTS).unionByName(_incidents(unended))
