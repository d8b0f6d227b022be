"""Hashes, document indexes and grouped deliveries kept as Parquet tables, for runs without a server."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VALUES = "name string, key string, value string, version bigint"


def put_values(df: DataFrame, name: str, key: str, value: str, folder: str) -> None:
    """Add the rows of `df` to hash or index `name` in `folder`; they replace what earlier writes put under the same keys."""
    version = F.lit(time.time_ns()).alias("version")
    df.select(F.lit(name).alias("name"), F.col(key).alias("key"), F.col(value).alias("value"), version).write.mode("append").parquet(folder)


def stored_values(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """(key, value) of the hash or index `name` in `folder`."""
    written = spark.read.schema(VALUES).parquet(folder)
    return written.where(F.col("name") == name).groupBy("key").agg(F.max_by("value", "version").alias("value"))


def deliver_groups(df: DataFrame, group_size: int, folder: str, batch_id: int = 0) -> None:
    """Write the rows of `df` as groups (partition_id, group_no, rows) of `group_size`; a partition's last one may be smaller.

    A batch that is delivered again replaces its groups, however it is partitioned.
    """
    place = F.monotonically_increasing_id()  # the partition's number, then the row's in 33 bits
    placed = df.select(F.struct("*").alias("row"), place.alias("place"))
    number = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    groups = placed.groupBy(
        F.shiftright("place", 33).cast("int").alias("partition_id"), F.floor(number / group_size).cast("bigint").alias("group_no")
    ).agg(F.sort_array(F.collect_list(F.struct("place", "row")))["row"].alias("rows"))
    groups.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
