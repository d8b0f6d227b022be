"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import written


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with an edge to another; component is its smallest node.

    Every round points the neighbours of each node at the smallest node among
    them, first the larger neighbours, then the smaller ones, until only stars
    are left. That takes about log(n) rounds, whatever the shape of the graph.
    The minimum per node is pre-aggregated, so a node with very many edges is
    no burden on one task. Null ends and loops are ignored.
    """
    links = _written(edges.select(F.col(a).alias("x"), F.col(b).alias("y")))
    state = _state(links)
    while True:
        links = _written(_to_smallest_of_all(links))
        links = _written(_to_smallest_below(links))
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("x").alias("node"), F.col("y").alias("component"))


def _written(links: DataFrame) -> DataFrame:
    """Each edge once, from its larger end `x` to its smaller end `y`."""
    down = links.where("x != y").select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y"))
    return written(down.distinct(), "components")


def _state(links: DataFrame) -> tuple:
    """Equal for equal edge sets."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first())


def _to_smallest_of_all(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of the node and its neighbours."""
    smallest = links.groupBy("x").agg(F.min("y").alias("least"))
    up = links.select(F.col("y").alias("x"), F.col("x").alias("y"))
    return up.join(smallest, "x", "left").select("y", F.coalesce("least", "x").alias("x"))


def _to_smallest_below(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("x").agg(F.min("y").alias("least"))
    return links.join(smallest, "x").select(F.col("y").alias("x"), F.col("least").alias("y")).union(smallest)
