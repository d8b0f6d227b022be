"""From raw documents to token ids: the stages that prepare a corpus for training.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with
all their columns; the last returns token ids. `run` stores the result of every
stage and hands it to the next, so that a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import benchmark_leaks, bpe, line_dedup, quality_model, simhash
from eventide.llm.tables import written
from eventide.sources.tables import read_table, table_path


def _identified(docs: DataFrame) -> DataFrame:
    """`docs` with a key of id and text, which tells documents apart whose id is missing or used twice."""
    return docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("text")))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels of the data folder."""
    model = quality_model.corpus_model(spark, data_dir)
    return docs.where(quality_model.quality_score(F.col("text"), model) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; those with no other words go."""
    left = line_dedup.drop_repeated_lines(docs)
    left = left.where((F.col("dropped_lines") == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    changed = F.col("dropped_lines") > 0
    return left.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = simhash.near_duplicate_groups(_identified(docs), id_column="_key")
    first = groups.where("doc_id = component_id").select(F.col("component_id").alias("_key")).distinct()
    return _identified(docs).join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(table_path(data_dir, "benchmark")).select("item_id", "text")
    leaks = benchmark_leaks.find_leaks(_identified(docs), items, id_column="_key")
    found = written(leaks.select(F.col("doc_id").alias("_key")).distinct(), "corpus_pipeline")
    return _identified(docs).join(found, "_key", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, ids, n_tokens, n_bytes): token ids of each document, and the bytes that they decode to, counted."""
    ranks = bpe.vocabulary()
    encoded = bpe.encode_documents(docs, ranks)
    n_bytes = F.octet_length(bpe.decode(F.col("ids"), ranks))
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), n_bytes.alias("n_bytes"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "corpus_pipeline")
    return docs
