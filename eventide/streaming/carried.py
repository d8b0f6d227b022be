"""Streams whose micro-batches hand rows on: what is still open after one is input of the next.

Logic that follows rows per key (open runs of failures, notices that wait for a
partner) is stated for all keys at once with DataFrame operators, instead of
calling Python once for every key. The open rows are a table beside the outputs.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

OPEN = "open"
#: Writes a table of a micro-batch by name and returns it as it was written.
Write = Callable[[str, DataFrame], DataFrame]


def _table(spark: SparkSession, folder: str, name: str, batch_id: int, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{name}/batch_id={batch_id}")


def run_carrying(
    source: DataFrame,
    step: Callable[[DataFrame, DataFrame, Write], None],
    schema: str,
    folder: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Start a query that calls `step(batch, open, write)` for every micro-batch.

    The step writes its tables with `write(name, rows)`. The one named "open", of
    type `schema`, goes to the step of the next micro-batch; the first gets an
    empty one. Tables and checkpoint are in
    `folder`. A micro-batch that is repeated after a stop reads the same open
    rows as before and replaces its own output, so nothing is lost or doubled.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _table(spark, folder, OPEN, batch_id - 1, schema) if batch_id else spark.createDataFrame([], schema)

        def write(name: str, rows: DataFrame) -> DataFrame:
            path = f"{folder}/{name}/batch_id={batch_id}"
            rows.write.mode("overwrite").parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        batch.persist()
        try:
            step(batch, before, write)
        finally:
            batch.unpersist()

    writer = source.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{folder}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def still_open(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows that the last micro-batch left open."""
    files = spark.read.schema(schema).parquet(f"{folder}/{OPEN}").inputFiles()
    return _table(spark, folder, OPEN, max(int(re.search(r"batch_id=(\d+)", f)[1]) for f in files), schema)


def written_so_far(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Table `name` of all micro-batches."""
    return spark.read.schema(schema).parquet(f"{folder}/{name}").drop("batch_id")
