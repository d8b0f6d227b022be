"""Jobs over the wide-column store: apply the mutation log, look up and scan cells, and
read or upsert wide rows with one struct per column family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.nested import map_of_present
from eventide.operators.cells import apply_mutations, current_cells, key_range, lookup, upsert_families
from eventide.session import work_path
from eventide.sources.tables import read_table

MAX_VERSIONS = {"info": 3, "stats": 1}
REQUESTED_CELLS = [("info", "name"), ("info", "city"), ("stats", "visits"), ("stats", "last_url")]
FIELD_OF_CELL = {("info", "name"): ("family1", "q1"), ("info", "city"): ("family2", "q2"), ("stats", "visits"): ("family2", "q3")}
FAMILIES = {"family1": ["q1"], "family2": ["q2", "q3"]}


def mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_mutations")


def wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wide_rows")


def apply_cell_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions that survive deletes, newest first, up to each family's version limit; written as the table state."""
    kept = apply_mutations(mutations(spark, data_dir), MAX_VERSIONS)
    path = work_path(spark, "cells")
    kept.write.parquet(path)
    return spark.read.parquet(path)


def lookup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value ('' when absent) of four cells for every row key of the wide table."""
    keys = wide_rows(spark, data_dir).select("rowkey").distinct()
    wanted = F.array(*[F.struct(F.lit(f).alias("family"), F.lit(q).alias("qualifier")) for f, q in REQUESTED_CELLS])
    requests = keys.select("rowkey", F.explode(wanted).alias("_c")).select("rowkey", "_c.family", "_c.qualifier")
    asked = F.concat_ws(":", "family", "qualifier").isin([f"{f}:{q}" for f, q in REQUESTED_CELLS])
    return lookup(requests, current_cells(mutations(spark, data_dir).where(asked | (F.col("op") == "delete_row"))))


def scan_cell_range(
    spark: SparkSession, data_dir: str, start_row: str = "u0000000", stop_row: str = "u0000001",
    family: str | None = None, qualifier: str | None = None,
) -> DataFrame:
    """Kept versions of row keys in [start_row, stop_row), optionally one cell only.

    The key range filters the mutation log at the scan (deletes of other rows
    cannot affect rows in range), so only the range is read and applied.
    """
    m = mutations(spark, data_dir).where(key_range(F.col("rowkey"), start_row, stop_row))
    if family is not None:
        m = m.where((F.col("family") == family) | (F.col("op") == "delete_row"))
    if qualifier is not None:
        m = m.where((F.col("qualifier") == qualifier) | (F.col("op") == "delete_row"))
    return apply_mutations(m, MAX_VERSIONS).select("rowkey", "family", "qualifier", "ts", "value")


def write_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest puts of three cells merged into the wide rows by row key, written back and read back."""
    merged = upsert_families(wide_rows(spark, data_dir), mutations(spark, data_dir), FIELD_OF_CELL, FAMILIES)
    path = work_path(spark, "wide_rows")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def read_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row key, one qualifier of family1 and the whole family2 (nested columns pruned at the scan)."""
    return wide_rows(spark, data_dir).select("rowkey", F.col("family1.q1").alias("q1"), "family2")


def profile_struct_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide rows as a map of present cells and a (name, city) struct."""
    w = wide_rows(spark, data_dir)
    cells = map_of_present({"family1:q1": F.col("family1.q1"), "family2:q2": F.col("family2.q2"), "family2:q3": F.col("family2.q3")})
    profile = F.struct(F.col("family1.q1").alias("name"), F.col("family2.q2").alias("city"))
    return w.select("rowkey", cells.alias("cells"), profile.alias("profile"))
