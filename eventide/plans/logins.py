"""Jobs over login attempts: repeated-failure detection and a per-user state machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordered import segment_of
from eventide.operators.patterns import StateMachine, consecutive, run_state_machine
from eventide.sources.tables import read_table

# Per-user scans run on one-minute segments of event time (see eventide.plans.clicks).
KEY_SEGMENT_MS = 60_000

# Login states: two failures are tolerated, the third and every further one alerts.
LOGIN_MACHINE = StateMachine(
    states=["Initial", "S1", "S2"],
    start="Initial",
    transitions={
        "Initial": {"fail": "S1", "success": "Initial"},
        "S1": {"fail": "S2", "success": "Initial"},
        "S2": {"fail": "S2", "success": "Initial"},
    },
    default="Initial",
    alerts=[("S2", "fail")],
)


def timed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_events").where(F.col("ts").isNotNull())


def _three_fails(spark: SparkSession, data_dir: str) -> DataFrame:
    logins = timed_logins(spark, data_dir)
    return consecutive(
        logins, "user_id", ["ts", "login_id"], segment_of(F.col("ts"), KEY_SEGMENT_MS),
        F.col("event_type") == "fail", 3, ["login_id", "ts", "ip"],
    )


def login_fail_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three adjacent failed logins of a user in event order (matches overlap)."""
    m = _three_fails(spark, data_dir)
    return m.select(
        "user_id", F.col("login_id_1").alias("first_id"), F.col("login_id_2").alias("second_id"), F.col("login_id_3").alias("third_id"),
        F.col("ts_1").alias("first_ts"), F.col("ts_3").alias("third_ts"),
    )


def login_fail_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same matches, returning the three matched events as a list of (login_id, ip, ts)."""
    m = _three_fails(spark, data_dir)
    events = F.array(*[
        F.struct(F.col(f"login_id_{j}").alias("login_id"), F.col(f"ip_{j}").alias("ip"), F.col(f"ts_{j}").alias("ts")) for j in (1, 2, 3)
    ])
    return m.select("user_id", F.col("login_id_1").alias("first_id"), events.alias("events"))


def login_state_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the login state machine (third and each further consecutive failure)."""
    logins = timed_logins(spark, data_dir).select("user_id", "login_id", "ts", "event_type")
    return run_state_machine(
        logins, LOGIN_MACHINE, "user_id", ["ts", "login_id"], segment_of(F.col("ts"), KEY_SEGMENT_MS), "event_type",
        ["user_id", "login_id", "ts"], "user_id string, login_id bigint, ts bigint",
    )
