"""Intermediate tables of multi-step jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import work_path


def written(df: DataFrame, job: str) -> DataFrame:
    """`df` stored as Parquet in the shared checkpoint folder and read back.

    Later steps read the files instead of computing `df` again, also after an
    executor is lost, and Spark knows the table's size: it broadcasts it in a
    join only below its own threshold.
    """
    path = work_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_filter(df: DataFrame, column: str, bits: int = 1 << 23) -> np.ndarray:
    """A table of `bits` bits, whatever the size of `df`, that says which hashes (bigint) may be in `column`.

    `may_hold` tells hashes that are certainly absent from those that may be present.
    """
    slot = F.pmod(F.col(column), F.lit(bits))
    words = df.select(F.floor(slot / 64).cast("int").alias("word"), F.expr("1L").alias("one"), (slot % 64).cast("int").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toArrow()
    table = np.zeros(bits // 64, np.uint64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash (uint64) whether the data behind a `hash_filter` may have it."""
    slots = hashes % np.uint64(len(table) * 64)
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1
