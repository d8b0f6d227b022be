"""The whole corpus pipeline on a small corpus with added copies, a repeated line and a benchmark passage."""

import os
import shutil

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_drops_copies_and_benchmark_passages(spark, tmp_path):
    given = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for table in ("labels", "benchmark"):
        shutil.copy(f"{given}/{table}.parquet", tmp_path)
    docs = spark.read.parquet(f"{given}/documents.parquet")
    item = spark.read.parquet(f"{given}/benchmark.parquet").orderBy(F.desc(F.length("text"))).first()["text"]
    good = corpus_pipeline.keep_good_quality(spark, docs, given).orderBy(F.desc(F.length("text"))).first()
    odd = [good.asDict() | {"doc_id": 10**9 + i, "text": text} for i, text in enumerate([good["text"], good["text"] + "\n" + item, None, ""])]
    docs.unionByName(spark.createDataFrame(odd, docs.schema)).write.parquet(f"{tmp_path}/documents.parquet")
    left = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 0 < len(left) <= docs.count() and not {10**9, 10**9 + 1} & set(left)
    assert all(r.n_tokens == len(r.ids) and r.n_bytes >= r.n_tokens for r in left.values())
