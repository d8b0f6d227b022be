"""Payload builders and text-line sources, on the odd tables and small made-up files."""

import json
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from eventide.plans import clicks, feed, gifts
from eventide.sinks.topics import TopicFolder
from eventide.sources.lines import read_lines, stream_lines


def test_sql_and_api_forms_give_the_same_counts(spark, data_root):
    d = os.path.join(data_root, "odd")
    sql = Counter(map(tuple, clicks.sql_user_url_counts(spark, d).collect()))
    api = Counter(map(tuple, clicks.api_user_url_counts(spark, d).collect()))
    assert sql == api and sql


def test_click_documents_have_one_field_named_by_the_user(spark, data_root):
    d = os.path.join(data_root, "odd")
    bodies = {r.doc_id: json.loads(r.body) for r in clicks.click_documents(spark, d).collect()}
    rows = clicks.index_click_documents(spark, d).collect()
    assert {r.doc_id: {r.field_name: r.field_value} for r in rows} == bodies and len(rows) == len(bodies)


def test_publishing_again_adds_only_copies(spark, data_root):
    d = os.path.join(data_root, "odd")
    for job in (feed.clicks_to_topic, feed.click_feed_to_json):
        topics = TopicFolder(os.path.join(tempfile.mkdtemp(prefix="eventide-topics-"), "topics"))
        first, second = (job(spark, d, topics).collect() for _ in range(2))
        assert set(first) == set(second) and first


def test_gift_documents_carry_the_totals(spark, data_root):
    totals = gifts.gift_window_totals(spark, os.path.join(data_root, "odd"))
    docs = {r.doc_id: json.loads(r.body) for r in gifts.gift_documents(totals).collect()}
    rows = {r.doc_id: r for r in totals.collect()}
    assert set(docs) == set(rows)
    for doc_id, body in docs.items():
        r = rows[doc_id]
        assert (body["host_id"], body["fans_id"], body["gift_count"]) == (r.host_id, r.fans_id, r.gift_count)


def test_text_lines_as_a_table_and_as_a_stream(spark):
    folder = tempfile.mkdtemp(prefix="eventide-lines-")
    lines = ["Mary, ./home, 1000", "", "  Bob,./cart,2000", "ünï, ./x, 3"]  # made-up lines
    with open(os.path.join(folder, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    assert [r.value for r in read_lines(spark, folder).collect()] == lines
    stream = stream_lines(spark, folder, max_files_per_trigger=1)
    out = os.path.join(folder + "-out")
    q = (
        stream.select(F.length("value").alias("n")).writeStream.format("parquet").option("path", out)
        .option("checkpointLocation", out + "-ckpt").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    assert sorted(r.n for r in spark.read.parquet(out).collect()) == sorted(len(x) for x in lines)
