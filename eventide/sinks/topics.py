"""Publishing to message topics: on a Kafka server, or in a folder where there is none.

Messages are (topic, key, value). Delivery is at least once: a retried
micro-batch or a repeated job may publish again, so consumers de-duplicate on
the message key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_frame(df: DataFrame, key: Column, value: Column, topic: Column | str) -> DataFrame:
    """Messages with key and value as strings and the topic of each row."""
    name = F.lit(topic) if isinstance(topic, str) else topic
    return df.select(name.alias("topic"), key.cast("string").alias("key"), value.cast("string").alias("value"))


class TopicServer:
    """Topics of a Kafka server (needs the Spark Kafka connector)."""

    def __init__(self, servers: str):
        self.servers = servers

    def publish(self, messages: DataFrame) -> None:
        messages.write.format("kafka").option("kafka.bootstrap.servers", self.servers).save()

    def messages(self, spark: SparkSession, *topics: str) -> DataFrame:
        reader = spark.read.format("kafka").option("kafka.bootstrap.servers", self.servers)
        found = reader.option("subscribe", ",".join(topics)).load()
        return found.select("topic", F.col("key").cast("string"), F.col("value").cast("string"))


class TopicFolder:
    """Topics kept as Parquet files, one folder each, under a path that all executors share."""

    def __init__(self, path: str):
        self.path = path

    def publish(self, messages: DataFrame) -> None:
        messages.write.mode("append").partitionBy("topic").parquet(self.path)

    def messages(self, spark: SparkSession, *topics: str) -> DataFrame:
        found = spark.read.schema("key string, value string, topic string").parquet(self.path)
        return found.where(F.col("topic").isin(*topics)).select("topic", "key", "value")
