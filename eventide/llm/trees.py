"""Totals of all subtrees of a tree or forest given as a table, by parallel tree contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import written

JOB = "trees"


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """(node, *values): for every row of `nodes` (node, parent, depth, *values) the sums over its subtree, itself included.

    Each node is listed once; a root's parent is null, and depth grows from
    parent to child. Every round compresses each chain of nodes with one child
    to its end and rakes all leaves into their parents. Only nodes with two or
    more children are left, fewer than half, whatever the shape of the tree.
    Compressed nodes get their totals afterwards from the ends of their chains,
    last round first. Values are never null.
    """
    live = written(nodes.select("node", "parent", "depth", *values), JOB)
    raked, chains = [], []
    while not live.isEmpty():
        children = live.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"), F.min("node").alias("child"))
        live = written(live.join(children, "node", "left"), JOB)
        chain = written(_compressed(live.where("children = 1"), values), JOB)
        top = F.min_by(F.struct("parent", *values), "depth").alias("top")
        tops = chain.groupBy(F.col("end").alias("node")).agg(top)
        rest = live.where("children is null or children > 1").join(tops, "node", "left")
        leaf = F.col("children").isNull()
        passed = [(F.coalesce(f"top.{v}", F.lit(0)) + F.when(leaf, F.col(v)).otherwise(0)).alias(f"passed_{v}") for v in values]
        parent = F.when(F.col("top").isNull(), F.col("parent")).otherwise(F.col("top.parent")).alias("parent")
        rest = written(rest.select("node", parent, "depth", *values, "children", *passed), JOB)
        gained = rest.groupBy(F.col("parent").alias("node")).agg(*[F.sum(f"passed_{v}").alias(f"gained_{v}") for v in values])
        totals = [(F.col(v) + F.coalesce(f"gained_{v}", F.lit(0))).alias(v) for v in values]
        raked.append(rest.where("children is null").select("node", *values))
        chains.append(chain)
        live = written(rest.where("children > 1").join(gained, "node", "left").select("node", "parent", "depth", *totals), JOB)
    return _expanded(raked, chains, values) if raked else nodes.select("node", *values)


def _compressed(links: DataFrame, values: list[str]) -> DataFrame:
    """(node, parent, depth, end, *values) for each node with one child.

    `end` is the first node below that has none or several; the values are
    summed from the node to just above it. Every round doubles the way covered.
    """
    way = links.select("node", "parent", "depth", F.col("child").alias("end"), *values, F.lit(False).alias("whole"))
    closed = [way.limit(0)]
    while not way.isEmpty():
        known = reduce(DataFrame.union, [*closed, way])
        further = known.select(
            F.col("node").alias("end"), F.col("end").alias("next"), F.col("whole").alias("last"), *[F.col(v).alias(f"more_{v}") for v in values]
        )
        sums = [(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values]
        longer = way.join(further, "end", "left").select(
            "node", "parent", "depth", F.coalesce("next", "end").alias("end"), *sums, F.coalesce("last", F.lit(True)).alias("whole")
        )
        longer = written(longer, JOB)
        closed.append(longer.where("whole"))
        way = longer.where("not whole")
    return reduce(DataFrame.union, closed).drop("whole")


def _expanded(raked: list[DataFrame], chains: list[DataFrame], values: list[str]) -> DataFrame:
    """Totals of all nodes: raked ones have theirs, compressed ones add those of the ends of their chains."""
    known = reduce(DataFrame.union, raked)
    for chain in reversed(chains):
        below = known.select(F.col("node").alias("end"), *[F.col(v).alias(f"below_{v}") for v in values])
        totals = chain.join(below, "end").select("node", *[(F.col(v) + F.col(f"below_{v}")).alias(v) for v in values])
        known = known.union(written(totals, JOB))
    return known
