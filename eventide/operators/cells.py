"""A wide-column store as tables: apply a put/delete log, look cells up, scan key ranges,
and upsert flat updates into family structs.

A put of (row, family, qualifier) at version ts survives unless a delete of
the same cell, or of the whole row, has a version >= ts, whatever the arrival
order. So deletes remove only a cell's oldest versions: each cell is first cut
to its newest puts, by partial aggregates that spread a busy cell or row over
many tasks, and only those few rows meet the deletes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = ["rowkey", "family", "qualifier"]


def without_deleted(puts: DataFrame, mutations: DataFrame) -> DataFrame:
    """`puts` (a cell and ts each) that no delete of their cell or row with the same or a later ts covers."""
    cell_del = mutations.where(F.col("op") == "delete_cell").groupBy(*CELL).agg(F.max("ts").alias("_cell_del"))
    row_del = mutations.where(F.col("op") == "delete_row").groupBy("rowkey").agg(F.max("ts").alias("_row_del"))
    newest = F.greatest("_cell_del", "_row_del")
    return (
        puts.join(cell_del, CELL, "left").join(row_del, "rowkey", "left")
        .where(newest.isNull() | (newest < F.col("ts"))).drop("_cell_del", "_row_del")
    )


def apply_mutations(mutations: DataFrame, max_versions: Mapping[str, int], default_versions: int = 1) -> DataFrame:
    """Kept versions per cell: rowkey, family, qualifier, ts, value, version_rank (1 = newest)."""
    puts = mutations.where(F.col("op") == "put").groupBy(*CELL, "ts").agg(F.max_by("value", "mutation_id").alias("value"))
    limit = F.lit(default_versions)
    for fam, n in max_versions.items():
        limit = F.when(F.col("family") == fam, F.lit(n)).otherwise(limit)
    top = max([default_versions, *max_versions.values()])
    w = Window.partitionBy(*CELL).orderBy(F.col("ts").desc())
    ranked = puts.withColumn("version_rank", F.row_number().over(w))
    # A constant bound first lets Spark cut each cell to `top` rows before the shuffle.
    newest = ranked.where(F.col("version_rank") <= top).where(F.col("version_rank") <= limit)
    return without_deleted(newest, mutations).select(*CELL, "ts", "value", "version_rank")


def current_cells(mutations: DataFrame) -> DataFrame:
    """Current value per cell: its newest put, unless that is deleted."""
    last = F.max_by(F.struct("ts", "value"), F.struct("ts", "mutation_id"))
    newest = mutations.where(F.col("op") == "put").groupBy(*CELL).agg(last.alias("_last")).select(*CELL, "_last.*")
    return without_deleted(newest, mutations).select(*CELL, "value")


def lookup(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Value per requested (rowkey, family, qualifier), '' when absent or null."""
    return requests.join(cells, CELL, "left").select(*CELL, F.coalesce(F.col("value"), F.lit("")).alias("value"))


def key_range(col: Column, start: str, stop: str) -> Column:
    """start <= key < stop, by binary (code point) string order."""
    return (col >= F.lit(start)) & (col < F.lit(stop))


def upsert_families(
    target: DataFrame, mutations: DataFrame, fields: Mapping[tuple[str, str], tuple[str, str]], families: Mapping[str, list[str]]
) -> DataFrame:
    """Merge the latest put per (rowkey, cell) into family structs of `target` by row key.

    `fields` maps a cell (family, qualifier) to a struct field (struct, field).
    The put with the highest (ts, mutation_id) wins and its value, even null,
    replaces the field. Unset fields keep the target's value; a null struct
    with a set field becomes a struct with its other fields null. Row keys
    only in the updates are inserted.
    """
    field = F.coalesce(*[
        F.when((F.col("family") == fam) & (F.col("qualifier") == q), F.lit(f"{st}.{fd}")) for (fam, q), (st, fd) in fields.items()
    ])
    updates = (
        mutations.where(F.col("op") == "put")
        .withColumn("_field", field)
        .where(F.col("_field").isNotNull())
        .groupBy("rowkey", "_field")
        .agg(F.max_by("value", F.struct("ts", "mutation_id")).alias("_v"))
    )
    all_fields = [f"{st}.{fd}" for st, fds in families.items() for fd in fds]
    pivoted = (
        updates.groupBy("rowkey")
        .pivot("_field", all_fields)
        .agg(F.first(F.struct(F.lit(True).alias("set"), F.col("_v").alias("v"))))
    )
    merged = target.alias("t").join(pivoted.alias("u"), "rowkey", "full_outer")
    out = [F.col("rowkey")]
    for st, fds in families.items():
        values, any_set = [], F.lit(False)
        for fd in fds:
            upd = F.col(f"u.`{st}.{fd}`")
            is_set = F.coalesce(upd["set"], F.lit(False))
            any_set = any_set | is_set
            values.append(F.when(is_set, upd["v"]).otherwise(F.col(f"t.{st}.{fd}")).alias(fd))
        out.append(F.when(F.col(f"t.{st}").isNull() & ~any_set, F.lit(None)).otherwise(F.struct(*values)).alias(st))
    return merged.select(*out)
