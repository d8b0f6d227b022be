"""Typed Parquet tables, batch or streaming.

Tables are read with their declared schema, so a malformed or drifted file
fails loudly instead of silently changing types, and column pruning and filter
pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import prepare
from eventide.sources.schemas import BY_NAME


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of table `name` stored as `<data_dir>/<name>.parquet`."""
    prepare(spark)
    reader = spark.read
    if name in BY_NAME:
        reader = reader.schema(BY_NAME[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of Parquet files of table `name` arriving under `path`."""
    prepare(spark)
    reader = spark.readStream.schema(BY_NAME[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
