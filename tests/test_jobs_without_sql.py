"""Jobs whose output has no exact SQL form: approximate counts, delivery, placement, per-task mapping."""

import os
from collections import Counter

from pyspark.sql import functions as F

from eventide.plans import clicks, phones


def test_approximate_distinct_counts_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    approx = {r.day: r.approx_users for r in clicks.approx_daily_unique_users(spark, d).collect()}
    c = clicks.timed_user_clicks(spark, d)
    exact = {r.day: r.n for r in c.groupBy(F.date_format(F.timestamp_millis("ts"), "yyyy-MM-dd").alias("day")).agg(
        F.countDistinct("user_name").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    approx_c = {r.city_id: r.approx_phones for r in phones.approx_city_distinct_phones(spark, d).collect()}
    s = phones.stays(spark, d)
    exact_c = {r.city_id: r.n for r in s.groupBy("city_id").agg(F.countDistinct("phone_hash").alias("n")).collect()}
    assert set(approx_c) == set(exact_c)
    assert all(abs(approx_c[k] - exact_c[k]) <= 0.05 * exact_c[k] for k in exact_c)


def test_buffered_delivery_delivers_each_row_once_in_groups(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = clicks.buffered_delivery(spark, d).collect()
    source = clicks.clicks(spark, d).count()
    assert len(got) == source
    groups = Counter((r.batch_id, r.partition_id, r.group_no) for r in got)
    assert all(size <= 10 for size in groups.values())
    by_partition = {}
    for (b, p, g), size in groups.items():
        by_partition.setdefault(p, []).append((g, size))
    for parts in by_partition.values():
        parts.sort()
        assert all(size == 10 for _, size in parts[:-1])


def test_redistribution_keeps_values(spark, data_root):
    d = os.path.join(data_root, "odd")
    base = Counter(map(tuple, clicks.clicks(spark, d).collect()))
    for mode in ["random", "round_robin", "single", "key"]:
        placed = clicks.redistribute_clicks(spark, d, mode=mode, partitions=2)
        rows = placed.collect()
        assert Counter(tuple(r[:-1]) for r in rows) == base
        if mode == "key":
            assert all(r.partition_id == r.click_id % 2 for r in rows)
        if mode == "single":
            assert {r.partition_id for r in rows} == {0}


def test_task_setup_map_tags_every_row(spark, data_root):
    d = os.path.join(data_root, "odd")
    rows = clicks.task_setup_map(spark, d).collect()
    assert len(rows) == clicks.clicks(spark, d).count()
    assert all(r.task_id >= 0 for r in rows)
    assert all((r.path is None) or ("?" not in r.path) for r in rows)


def test_console_preview_is_labeled(spark, data_root):
    rows = clicks.console_preview(spark, os.path.join(data_root, "odd")).collect()
    assert 0 < len(rows) <= 20 and {r.label for r in rows} == {"user_counts"}
    assert [r.row for r in rows] == list(range(1, len(rows) + 1))
