"""Small samples against answers worked out by hand: ten clicks of three users, and orders joined with clicks."""

from collections import Counter

import pytest

from eventide.plans import clicks, orders
from tables import at, write_tables

# Made up for the test: (second, user, url).
VISITS = [
    (2, "Nora", "./fav"), (4, "Omar", "./search?q=a"), (8, "Omar", "./fav"), (12, "Omar", "./fav"), (14, "Nora", "./fav"),
    (16, "Omar", "./home"), (20, "Omar", "./fav"), (21, "Pia", "./home"), (24, "Omar", "./fav"), (26, "Nora", "./pay"),
]


@pytest.fixture(scope="module")
def folder(spark):
    events = [(i, user, url, s * 1000, at(s)) for i, (s, user, url) in enumerate(VISITS)]
    return write_tables(spark, {"click_events": events})


def _end_s(ts):
    return int((ts - at(0).replace(tzinfo=None)).total_seconds())


def test_counts_and_top_users(spark, folder):
    assert {r.user_name: r.row_count for r in clicks.clicks_per_user(spark, folder).collect()} == {"Omar": 6, "Nora": 3, "Pia": 1}
    assert [r.user_name for r in clicks.global_top_users(spark, folder).orderBy("rank").collect()] == ["Omar", "Nora"]


def test_windows(spark, folder):
    tumble = {(_end_s(r.window_end), r.user_name): r.cnt for r in clicks.tumble_user_counts(spark, folder).collect()}
    assert tumble == {
        (10, "Nora"): 1, (10, "Omar"): 2, (20, "Nora"): 1, (20, "Omar"): 2, (30, "Nora"): 1, (30, "Omar"): 2, (30, "Pia"): 1,
    }
    assert {_end_s(r.window_end): r.uv for r in clicks.window_unique_users(spark, folder).collect()} == {10: 2, 20: 2, 30: 3}
    top = {(_end_s(r.window_end), r.rank): (r.url, r.views) for r in clicks.hop_top_urls(spark, folder).collect()}
    assert top[15, 1] == ("./fav", 3) and (15, 2) not in top
    assert top[20, 1] == ("./fav", 2) and top[20, 2] == ("./home", 1)


def test_running_state(spark, folder):
    avg = {}
    for r in clicks.moving_average_ts(spark, folder).collect():
        avg.setdefault(r.user_name, []).append(r.avg_ts)
    assert {u: sorted(v) for u, v in avg.items()} == {
        "Omar": [4000, 6000, 8000, 10000, 14000, 18000], "Nora": [2000, 8000, 14000], "Pia": [21000],
    }
    assert [(r.user_name, r.avg_ts) for r in clicks.every_fifth_average(spark, folder).collect()] == [("Omar", 12000)]
    fires = sorted((r.user_name, r.fire_ts, r.cnt) for r in clicks.periodic_user_counts(spark, folder).collect())
    assert fires == [
        ("Nora", 12000, 1), ("Nora", 24000, 2), ("Nora", 36000, 3), ("Omar", 14000, 3), ("Omar", 26000, 6), ("Pia", 31000, 1),
    ]
    ops = Counter(r.op for r in clicks.count_changelog_job(spark, folder).collect())
    assert ops == {"+I": 3, "-U": 7, "+U": 7}


def test_last_url(spark, folder):
    last = {r.user_name: r.url for r in clicks.last_url_per_user(spark, folder).collect()}
    assert last == {"Nora": "./pay", "Omar": "./fav", "Pia": "./home"}


def test_order_and_click_joins(spark):
    # Clicks match from 5 s before an order to 10 s after it; in the window join, within the same 5 seconds.
    order_rows = [(1, "Nora", "p1", "create", 40_000), (2, "Omar", "p2", "create", 70_000), (3, "Pia", "p3", "create", 75_000)]
    times = [("Nora", 52_000), ("Nora", 44_000), ("Omar", 78_000), ("Nora", 36_000), ("Nora", 34_000), ("Omar", 40_000), ("Nora", 49_000)]
    click_rows = [(i, user, "./fav", t, at(100 + i)) for i, (user, t) in enumerate(times)]
    d = write_tables(spark, {"order_events": order_rows, "click_events": click_rows})
    interval = sorted((r.order_id, r.click_ts) for r in orders.interval_join_orders_clicks(spark, d).collect())
    assert interval == [("p1", 36_000), ("p1", 44_000), ("p1", 49_000), ("p2", 78_000)]
    assert [(r.order_id, r.click_id) for r in orders.window_join_orders_clicks(spark, d).collect()] == [("p1", 1)]


def test_window_groups(spark):
    # Three orders and a click of k share a window; m's order shares the next one with two clicks.
    order_rows = [(i, u, f"{u}{t}", "create", t * 1000) for i, (u, t) in enumerate([("k", 11), ("k", 12), ("k", 14), ("m", 15)])]
    click_rows = [(10 + i, u, "./pay", t * 1000, at(t)) for i, (u, t) in enumerate([("m", 19), ("k", 13), ("m", 16)])]
    d = write_tables(spark, {"order_events": order_rows, "click_events": click_rows})
    assert orders.window_join_orders_clicks(spark, d).count() == 5
    groups = {r.user_id: (len(r.order_event_ids), len(r.click_ids)) for r in orders.window_cogroup_orders_clicks(spark, d).collect()}
    assert groups == {"k": (3, 1), "m": (1, 2)}
