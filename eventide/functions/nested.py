"""Struct and map columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_of_present(entries: dict[str, Column]) -> Column:
    """MAP<STRING,STRING> with an entry for each non-null value (empty map when none)."""
    pairs = F.array(*[F.struct(F.lit(k).alias("key"), v.cast("string").alias("value")) for k, v in entries.items()])
    kept = F.filter(pairs, lambda e: e["value"].isNotNull())
    return F.map_from_entries(kept)


def struct_of(**fields: Column) -> Column:
    return F.struct(*[v.alias(k) for k, v in fields.items()])
