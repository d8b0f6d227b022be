"""Clicks matched against behavior rules that may change while the stream runs, and whether payment followed.

Clicks arrive up to `LATENESS_MS` after their own time. So all clicks of before
the latest arrival less that time are known, and are followed per user in order.
Three things stay open after a micro-batch: later clicks, each user's last
followed click, and matches that may still be paid in time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.joins import rules_in_force
from eventide.operators.ordered import Agg, cut_busy_keys, running, segment_of
from eventide.streaming.carried import OPEN, Write, run_carrying, still_open, written_so_far

LATENESS_MS, PAY_WITHIN_MS, SEGMENT_MS = 60_000, 900_000, 60_000
PAGE = "./pay"
#: Clicks have no rule_id, matches no url; `followed` tells a user's last followed click.
OPEN_ROWS = "user_name string, ts bigint, click_id bigint, url string, followed boolean, rule_id bigint"
OUTCOMES = "click_id bigint, user_name string, rule_id bigint, matched_ts bigint, paid_click_id bigint, paid_ts bigint"


def _users(clicks: DataFrame) -> DataFrame:
    """Each user's number of clicks, and the last one."""
    return clicks.groupBy("user_name").agg(F.count("*").alias("clicks"), F.max(F.struct("ts", "click_id", "url")).alias("last"))


def _matches(clicks: DataFrame, users: DataFrame, rules: DataFrame) -> DataFrame:
    """(user_name, ts, click_id, rule_id) of the clicks, not followed before, that complete the rule in force."""
    order = [F.col("ts"), F.col("click_id")]
    cut = cut_busy_keys(clicks, ["user_name"], segment_of(F.col("ts"), SEGMENT_MS), users, F.col("clicks"))
    pairs = running(cut, ["user_name"], order, "segment", [Agg("before", "prev", F.col("url"))])
    actions = [("before", "action1"), ("url", "action2")]
    found = rules_in_force(pairs.where("not followed"), F.timestamp_millis("ts"), rules, "effective_from", "rule_id", actions)
    return found.select("user_name", "ts", "click_id", "rule_id")


def _and_payments(matches: DataFrame, clicks: DataFrame) -> DataFrame:
    """The matches, and the payment clicks not followed before with their place in `pay`."""
    pays = clicks.where((F.col("url") == PAGE) & ~F.col("followed")).select("user_name", "ts", "click_id", F.struct("ts", "click_id").alias("pay"))
    return matches.unionByName(pays, allowMissingColumns=True)


def _with_payment(together: DataFrame) -> DataFrame:
    """The matches with `paid` (ts, click_id), the user's first payment click after each if it came in time.

    Matches and payments of a user are read backwards as one sequence that
    carries the earliest payment so far, so no match meets more than one.
    """
    # ~x falls as x rises; a match comes before a payment by the same click
    backwards = [F.bitwise_not("ts"), F.bitwise_not("click_id"), F.col("pay").isNotNull()]
    segment = segment_of(backwards[0], SEGMENT_MS)
    found = running(together, ["user_name"], backwards, segment, [Agg("paid", "min_struct", F.col("pay"))]).where("pay is null")
    in_time = F.col("paid.ts") - F.col("ts") < PAY_WITHIN_MS
    return found.withColumn("paid", F.when(in_time, F.col("paid"))).drop("pay")


def _outcomes(matches: DataFrame) -> DataFrame:
    paid = [F.col("paid.click_id").alias("paid_click_id"), F.col("paid.ts").alias("paid_ts")]
    return matches.select("click_id", "user_name", "rule_id", F.col("ts").alias("matched_ts"), *paid)


def match_rules(clicks: DataFrame, rules: Callable[[], DataFrame], folder: str, available_now: bool = False) -> StreamingQuery:
    """Follow the clicks of a stream that come in order of `ingest_time`.

    `rules()` reads the rules anew for every micro-batch, so that one published
    while the stream runs holds from its `effective_from` on. Table `outcomes` in
    `folder` gets each match once it is paid or can no longer be in time. Clicks
    without a user or a time, with one after their arrival, or more than
    `LATENESS_MS` before it go to `set_aside`. Copies of a click are one click.
    """

    def step(batch: DataFrame, before: DataFrame, write: Write) -> None:
        time, arrival = F.timestamp_millis("ts"), F.col("ingest_time")
        timely = F.col("user_name").isNotNull() & (time <= arrival) & (F.timestamp_millis(F.col("ts") + LATENESS_MS) >= arrival)
        accepted = F.coalesce(timely, F.lit(False))
        known_until = (batch.agg(F.max(F.unix_millis(arrival))).first()[0] or 0) - LATENESS_MS
        new = batch.where(accepted).select("user_name", "ts", "click_id", "url", F.lit(False).alias("followed"))
        clicks = before.where("rule_id is null").drop("rule_id").unionByName(new).dropDuplicates(["click_id"])
        clicks = write("clicks", clicks)
        ready = clicks.where(F.col("ts") < known_until)
        users = write("users", _users(ready))
        waiting = before.where("rule_id is not null").select("user_name", "ts", "click_id", "rule_id")
        # Written first, as the scan for payments reads its input twice
        together = write("matches_and_payments", _and_payments(waiting.unionByName(_matches(ready, users, rules())), ready))
        matches = write("matches", _with_payment(together))
        decided = F.col("paid").isNotNull() | (F.col("ts") + PAY_WITHIN_MS <= known_until)
        write("outcomes", _outcomes(matches.where(decided)))
        write("set_aside", batch.where(~accepted))
        last = users.select("user_name", "last.*", F.lit(True).alias("followed"))
        still = clicks.where(F.col("ts") >= known_until).unionByName(last)
        write(OPEN, still.unionByName(matches.where(~decided).drop("paid"), allowMissingColumns=True))

    return run_carrying(clicks, step, OPEN_ROWS, folder, available_now)


def all_outcomes(spark: SparkSession, rules: DataFrame, folder: str) -> DataFrame:
    """The outcome of every match once the stream has come to its end."""
    rows = still_open(spark, folder, OPEN_ROWS)
    clicks, waiting = rows.where("rule_id is null").drop("rule_id"), rows.where("rule_id is not null")
    matches = waiting.select("user_name", "ts", "click_id", "rule_id").unionByName(_matches(clicks, _users(clicks), rules))
    return written_so_far(spark, folder, "outcomes", OUTCOMES).unionByName(_outcomes(_with_payment(_and_payments(matches, clicks))))
