"""Typed CSV tables, event-time declaration and console previews on small made-up inputs."""

import os
import tempfile

from pyspark.sql import functions as F

from eventide.operators.event_time import with_event_time
from eventide.sinks.files import write_console, write_csv
from eventide.sources.csv import read_csv_table
from eventide.sources.schemas import CLICK_LINE


def test_csv_table_trims_types_and_routes_bad_lines(spark):
    folder = tempfile.mkdtemp(prefix="eventide-csv-")
    lines = [
        "Mary, ./home, 1000",
        "Bob,./cart,2000 ",
        "\tAlice ,  ./prod?id=1 ,3000",
        '"Smith, J", "./search?q=a,b", 4000',
        "bad, ./x, 12.5",
        ", ./x, 5",
        "Eve, ./pay,",
    ]
    with open(os.path.join(folder, "clicks.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    got = [tuple(r) for r in read_csv_table(spark, folder, CLICK_LINE).collect()]
    assert got == [
        ("Mary", "./home", 1000, "clean"),
        ("Bob", "./cart", 2000, "clean"),
        ("Alice", "./prod?id=1", 3000, "clean"),
        ("Smith, J", "./search?q=a,b", 4000, "clean"),
        (None, None, None, "dirty"),
        (None, "./x", 5, "clean"),
        ("Eve", "./pay", None, "clean"),
    ]


def test_csv_round_trip_keeps_separators_and_nulls(spark):
    folder = tempfile.mkdtemp(prefix="eventide-csv-")
    rows = [("a,b", './q?x="1"', 1), (None, "./home", None), ("ünï", "./x", -5)]
    df = spark.createDataFrame(rows, CLICK_LINE)
    write_csv(df, os.path.join(folder, "t"))
    back = read_csv_table(spark, os.path.join(folder, "t"), CLICK_LINE)
    assert sorted(map(tuple, back.collect()), key=str) == sorted([r + ("clean",) for r in rows], key=str)


def test_event_time_from_units_and_text(spark):
    df = spark.createDataFrame([(1_500, 2, "1970-01-01 00:00:03", "bad")], "ms long, s long, txt string, junk string")
    out = (
        with_event_time(df, "ms", "t_ms", truncate_to="second")
        .transform(lambda d: with_event_time(d, "s", "t_s", unit="s"))
        .transform(lambda d: with_event_time(d, "txt", "t_txt", unit="text"))
        .transform(lambda d: with_event_time(d, "junk", "t_junk", unit="text"))
        .select(*[F.unix_micros(c).alias(c) for c in ["t_ms", "t_s", "t_txt", "t_junk"]])
        .first()
    )
    assert tuple(out) == (1_000_000, 2_000_000, 3_000_000, None)


def test_console_preview_of_a_batch_frame(spark, capsys):
    df = spark.createDataFrame([("Mary", 2)], "user_name string, cnt long")
    assert write_console(df, "user_counts") is None
    printed = capsys.readouterr().out
    assert "== user_counts ==" in printed and "Mary" in printed


def test_console_sink_of_a_stream(spark):
    folder = tempfile.mkdtemp(prefix="eventide-console-")
    spark.createDataFrame([("Mary", 1_000)], "user_name string, ts long").write.parquet(os.path.join(folder, "in"))
    stream = spark.readStream.schema("user_name string, ts long").parquet(os.path.join(folder, "in"))
    counts = stream.groupBy("user_name").count()
    q = write_console(counts, "stream_counts", output_mode="complete", checkpoint=os.path.join(folder, "ckpt"))
    try:
        q.processAllAvailable()
        assert q.lastProgress is not None and q.lastProgress["numInputRows"] == 1
    finally:
        q.stop()
