"""Branching rows: independent filtered branches with a remainder, first-match routing,
conditional row expansion, and explicit physical redistribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_branches(df: DataFrame, branches: Sequence[tuple[str, Column]], rest: str = "rest", out: str = "branch") -> DataFrame:
    """One row per (row, branch it belongs to); rows in no branch go to `rest`.

    Branches are independent (a row may be in several). A null predicate
    counts as not matching. One scan produces every branch; write with
    `partitionBy(out)` to give each branch its own output.
    """
    hits = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in branches]
    none = F.lit(True)
    for _, cond in branches:
        none = none & ~F.coalesce(cond, F.lit(False))
    names = F.filter(F.array(*hits, F.when(none, F.lit(rest))), lambda x: x.isNotNull())
    return df.withColumn(out, F.explode(names))


def route_first_match(df: DataFrame, routes: Sequence[tuple[str, Column]], default: str, out: str = "route") -> DataFrame:
    """Add `out`: the first route whose condition holds (null conditions do not hold), else `default`."""
    expr = None
    for name, cond in routes:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(name)) if expr is None else expr.when(c, F.lit(name))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(out, expr)


def expand_rows(df: DataFrame, cases: Sequence[tuple[Column, Sequence[tuple[str, Column]]]], keep: Sequence[str]) -> DataFrame:
    """Emit zero or more (kind, value) rows per row: the first matching case decides."""
    expr = None
    for cond, outs in cases:
        arr = F.array(*[F.struct(F.lit(k).alias("kind"), v.cast("string").alias("value")) for k, v in outs])
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, arr) if expr is None else expr.when(c, arr)
    return df.select(*keep, F.explode(expr).alias("_e")).select(*keep, "_e.kind", "_e.value")


def redistribute(df: DataFrame, mode: str, partitions: int, key: Column | None = None) -> DataFrame:
    """Place rows into `partitions` partitions without changing them.

    Modes: 'random' (a seeded random key), 'round_robin', 'single' (one
    partition) and 'key' (the partition number computed by `key`, modulo
    `partitions`).
    """
    if mode == "random":
        return df.repartition(partitions, F.rand(seed=17))
    if mode == "round_robin":
        return df.repartition(partitions)
    if mode == "single":
        return df.repartition(1)
    if mode == "key":
        if key is None:
            raise ValueError("mode 'key' needs a key expression")
        return df.repartitionById(partitions, F.pmod(key, F.lit(partitions)).cast("int"))
    raise ValueError(f"unknown mode {mode}")
