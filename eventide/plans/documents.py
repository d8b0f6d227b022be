"""Jobs over document text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import tokens
from eventide.sources.tables import read_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each space-separated token over all document texts (no case folding)."""
    docs = read_table(spark, data_dir, "documents").select("text")
    return docs.select(F.explode(tokens(F.col("text"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
