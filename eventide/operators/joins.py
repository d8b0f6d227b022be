"""Joins of two event streams: window join, interval join, window co-group, unbounded
inner join and an as-of join against versioned rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_to


def window_join(left: DataFrame, right: DataFrame, lkey: str, rkey: str, lts: str, rts: str, size: int) -> DataFrame:
    """Inner join of rows sharing a key and a tumbling window of `size` ms.

    The window start is part of the join key, so a hot key is spread over its
    windows instead of meeting in one partition.
    """
    l2 = left.withColumn("_ws", floor_to(F.col(lts), size))
    r2 = right.withColumn("_ws", floor_to(F.col(rts), size))
    return l2.join(r2, (l2[lkey] == r2[rkey]) & (l2["_ws"] == r2["_ws"]), "inner").drop(r2["_ws"])


def interval_join(
    left: DataFrame, right: DataFrame, lkey: str, rkey: str, lts: str, rts: str, lower: int, upper: int
) -> DataFrame:
    """Pairs with equal keys and left.ts + lower <= right.ts <= left.ts + upper (both bounds included).

    Equality on the key alone would compare all pairs of a hot key. Right rows
    go to one bucket of width upper - lower; left rows are repeated into the
    (at most two) buckets their interval touches. The bucket joins the key, so
    each pair is found exactly once and a hot key spreads over time.
    """
    width = max(upper - lower, 1)
    r2 = right.withColumn("_b", floor_to(F.col(rts), width))
    lo, hi = F.col(lts) + lower, F.col(lts) + upper
    buckets = F.sequence(floor_to(lo, width), floor_to(hi, width), F.lit(width).cast("bigint"))
    l2 = left.withColumn("_b", F.explode(buckets))
    cond = (l2[lkey] == r2[rkey]) & (l2["_b"] == r2["_b"]) & r2[rts].between(l2[lts] + lower, l2[lts] + upper)
    return l2.join(r2, cond, "inner").drop(l2["_b"]).drop(r2["_b"])


def window_cogroup(
    left: DataFrame, right: DataFrame, lkey: str, rkey: str, lts: str, rts: str, lid: str, rid: str, size: int,
    key_out: str, lids_out: str, rids_out: str,
) -> DataFrame:
    """Per (key, tumbling window) both sides' ids as ascending lists; either side may be empty."""
    lt = left.select(F.col(lkey).alias("_k"), floor_to(F.col(lts), size).alias("_ws"), F.col(lid).alias("_l"), F.lit(None).cast("bigint").alias("_r"))
    rt = right.select(F.col(rkey).alias("_k"), floor_to(F.col(rts), size).alias("_ws"), F.lit(None).cast("bigint").alias("_l"), F.col(rid).alias("_r"))
    return (
        lt.unionByName(rt)
        .groupBy("_k", "_ws")
        .agg(F.sort_array(F.collect_list("_l")).alias(lids_out), F.sort_array(F.collect_list("_r")).alias(rids_out))
        .select(F.col("_k").alias(key_out), F.timestamp_millis("_ws").alias("window_start"), lids_out, rids_out)
    )


def rules_in_force(
    events: DataFrame, at: Column, rules: DataFrame, effective_from: str, rule_id: str, on: list[tuple[str, str]]
) -> DataFrame:
    """Join each event to the rule in force at `at` if the columns in `on` (event column, rule column) are equal.

    A rule holds from its effective_from until the next rule's; no rule holds
    before the first. The rules' columns are an equality key and the interval
    is a further condition, so Spark chooses the join by the tables' sizes.
    """
    w = Window.orderBy(F.col(effective_from), F.col(rule_id))
    spans = rules.withColumn("_to", F.lead(effective_from).over(w)).withColumnRenamed(effective_from, "_from")
    timed = events.withColumn("_at", at)
    matches = (F.col("_at") >= F.col("_from")) & (F.col("_to").isNull() | (F.col("_at") < F.col("_to")))
    for event_column, rule_column in on:
        matches &= timed[event_column] == spans[rule_column]
    return timed.join(spans, matches).drop("_at", "_from", "_to")
