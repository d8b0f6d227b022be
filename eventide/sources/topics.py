"""Message topics (Kafka). Needs the Spark Kafka connector on the classpath."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import prepare


def read_topic(
    spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest", options: dict[str, str] | None = None
) -> DataFrame:
    """Streaming read of `topic` as (msg_offset, shard, value, arrival); offsets live in the query checkpoint."""
    prepare(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("shard"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrival"),
    )
