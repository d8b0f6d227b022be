"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node stands for a sequence of turns that some conversation begins with. Its
identity is a digest of running sums over the hashes of its turns, each mixed
with its position, so that every turn of a conversation finds its own node and
the one above it without looking at the other turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import written
from eventide.llm.trees import subtree_totals
from eventide.operators.ordered import Agg, running, segment_of

JOB = "conversation_trie"
#: Turns of one conversation that are put in order together.
SEGMENT_TURNS = 4096


def _identity(depth: Column, *sums: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(",", depth.cast("long"), *sums)))


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, size) for every turn; `size` is its number of characters."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    marks = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(0), role).alias("b"), F.length(text).alias("size")
    )
    marks = written(marks, JOB)
    segment = F.coalesce(segment_of(F.col("turn"), SEGMENT_TURNS), F.lit(-1 << 62))
    order = [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")]
    placed = running(marks, ["conv_id"], order, segment, [Agg("depth", "count")])
    placed = placed.select("conv_id", "depth", "size", *[F.xxhash64("depth", x).cast("decimal(20,0)").alias(x) for x in "ab"])
    placed = written(placed, JOB)
    sums = [Agg(f"sum_{x}", "sum", F.col(x)) for x in "ab"]
    summed = running(placed, ["conv_id"], [F.col("depth")], segment_of(F.col("depth"), SEGMENT_TURNS), sums)
    return summed.select(
        "conv_id",
        "depth",
        _identity(F.col("depth"), F.col("sum_a"), F.col("sum_b")).alias("node"),
        _identity(F.col("depth") - 1, F.col("sum_a") - F.col("a"), F.col("sum_b") - F.col("b")).alias("parent"),
        "size",
    )


def digests(members: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of each node's conversation ids in `members` (node, conv_id), ascending and comma-joined.

    Ids are sorted over all tasks, whatever their node, and joined there to long
    strings, so that one task only reads a few strings of a very common node.
    """
    members = written(members, JOB)

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            ids = rows["conv_id"].astype(str).groupby(rows["node"], sort=False)
            yield pd.DataFrame({"node": ids.first().index, "first": rows.groupby("node", sort=False)["conv_id"].first().to_numpy(), "ids": ids.agg(",".join).to_numpy()})

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for rows in batches:
            found = []
            for own, ids in zip(rows["node"], rows["ids"], strict=True):
                if own == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    found.append((node, state.hexdigest()))
                node, state = own, hashlib.sha256(ids.encode())
            yield pd.DataFrame(found, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    in_order = members.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    strings = in_order.mapInPandas(joined, "node binary, first long, ids string")
    return strings.repartition("node").sortWithinPartitions("node", "first").mapInPandas(hashed, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of turns (role, text) with which a conversation begins, from the empty one on.

    `turns` has conv_id, turn, role and text. Turns are ordered by `turn`, null
    first, equal ones by their content; null roles and texts are empty, repeated
    rows are repeated turns, and rows without a conv_id are ignored.
    `conversations` (conv_id) may name others, which have no turns.

    Columns: conv_id, the smallest of the conversations that begin so; depth, the
    number of turns; parent_conv_id, conv_id of the sequence without its last turn;
    n_convs, the conversations; n_children; n_leaves, the sequences without a
    continuation among it and all its continuations; saved_chars, the characters
    saved among these if each last turn is stored once instead of once a
    conversation; ends_sha256, a digest of the conversations that end here.
    """
    root = F.unhex(F.md5(F.lit("0,0,0")))
    prefixes = written(_prefixes(turns), JOB)
    ids = prefixes.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").where("conv_id is not null"))
    empty = ids.distinct().select("conv_id", F.expr("0L").alias("depth"), root.alias("node"), F.expr("cast(null as binary)").alias("parent"), F.lit(0).alias("size"))
    prefixes = prefixes.union(empty)
    ends = prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")).select("node", "conv_id")
    nodes = written(
        prefixes.groupBy("node", "parent", "depth", "size").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")), JOB
    )
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")), JOB)
    own = nodes.select(
        "node", "parent", "depth", F.expr("bigint(n_children = 0)").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_chars")
    )
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(above, "parent", "left").join(subtree_totals(own, ["n_leaves", "saved_chars"]), "node").join(digests(ends), "node", "left")
    none = F.sha2(F.lit(b""), 256)
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", F.coalesce("ends_sha256", none).alias("ends_sha256")
    )
