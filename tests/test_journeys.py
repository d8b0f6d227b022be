"""Visits, touches, funnels, flows and table histories against plain models on the odd tables, and with one dominant key."""

import datetime as dt
import json
import os
import random
import tempfile
from collections import defaultdict

import pytest

from eventide.operators import ordered
from eventide.plans import behavior, orders, phones, visits
from tables import at, write_tables


def collected(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def busy(spark):
    """Tables of one user who never pauses, and a few others; made up for the test."""
    rng = random.Random(5)
    urls = ["./home", "./pay", "./Pay", None, "./prod?id=1"]
    clicks = [(i, "busy", rng.choice(urls), 1000 * rng.randrange(4_000), at(0)) for i in range(900)]
    clicks += [(1000 + i, rng.choice(["a", "A", None]), rng.choice(urls), rng.choice([None, 600_000 * rng.randrange(300)]), at(0)) for i in range(150)]
    users = ["busy"] * 3 + ["a", "b"]
    events = [(i, rng.choice(users), f"o{i % 70}", rng.choice(["create", "create", "pay", "modify"]), 1000 * rng.randrange(-10, 90_000)) for i in range(200)]
    return write_tables(spark, {"click_events": clicks + clicks[::7], "order_events": events, "payment_logs": []})


@pytest.fixture(scope="module", params=["odd", "busy"])
def folder(request, data_root, busy):
    return busy if request.param == "busy" else os.path.join(data_root, "odd")


def table(spark, folder, name):
    return [r.asDict(recursive=True) for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def once(clicks):
    return {c["click_id"]: c for c in clicks}.values()


@pytest.mark.parametrize("busy_rows", [100, 10_000])
def test_visits(spark, folder, monkeypatch, busy_rows):
    monkeypatch.setattr(ordered, "BUSY_ROWS", busy_rows)
    per_user = defaultdict(list)
    for c in once(table(spark, folder, "click_events")):
        if c["user_name"] is not None and c["ts"] is not None:
            per_user[c["user_name"]].append((c["ts"], c["click_id"], c["url"]))
    want = []
    for user, clicks in per_user.items():
        split = []
        for c in sorted(clicks, key=lambda c: c[:2]):
            if not split or c[0] - split[-1][-1][0] > 1_800_000:
                split.append([])
            split[-1].append(c)
        for v in split:
            urls = [c[2] for c in v]
            want.append((user, v[0][0], v[-1][0], len(v), len(set(urls) - {None}), urls[0], urls[-1], "./pay" in urls))
    assert len(want) > 20 and collected(visits.visit_sessions(spark, folder)) == sorted(want, key=str)


def test_visits_of_all_but_busy_users_need_one_shuffle_by_user(spark, busy, capsys):
    capsys.readouterr()
    visits.visit_sessions(spark, busy).explain()
    plan = capsys.readouterr().out
    # the first input of the union is the part with the users who stay whole
    whole = [line for line in plan.partition("Union")[2].splitlines() if line.startswith("   :") and "Exchange hashpartitioning" in line]
    assert whole and not [line for line in whole if "start_ts" in line], plan


def test_last_touch_before_each_order(spark, folder):
    clicks = [c for c in once(table(spark, folder, "click_events")) if None not in (c["user_name"], c["url"], c["ts"])]
    events = [e for e in table(spark, folder, "order_events") if e["ts"] is not None]
    events.sort(key=lambda e: (e["ts"], e["event_id"]))
    per_order, per_user, want = defaultdict(list), defaultdict(list), []
    for e in events:
        per_order[e["order_id"]].append(e)
    for c in clicks:
        per_user[c["user_name"]].append((c["ts"], c["click_id"], c["url"]))
    for order, own in per_order.items():
        first = next((i for i, e in enumerate(own) if e["event_type"] == "create"), None)
        if first is None:
            continue
        ts = own[first]["ts"]
        pay = next((e["ts"] for e in own[first + 1 :] if e["event_type"] == "pay"), None)
        touch = max((c for c in per_user[own[first]["user_id"]] if ts - 86_400_000 <= c[0] <= ts), default=None)
        found = (touch[1], touch[2], ts - touch[0]) if touch else (None, None, None)
        want.append((order, own[first]["user_id"], ts, *found, pay is not None and pay - ts < 900_000))
    assert any(w[3] for w in want) and collected(orders.order_last_touch(spark, folder)) == sorted(want, key=str)


def test_audit_of_orders(spark, data_root):
    folder = os.path.join(data_root, "odd")
    events = sorted((e["ts"], e["event_id"], e["order_id"], e["user_id"], e["event_type"]) for e in table(spark, folder, "order_events") if e["ts"] is not None)
    found = {}
    for ts, _, order, user, kind in events:
        o = found.setdefault(order, [user, None, None])
        if kind == "pay" and o[1] is None:
            o[1] = ts
    for p in table(spark, folder, "payment_logs"):
        if p["ts"] is not None:
            o = found.setdefault(p["order_id"], [None, None, None])
            if p["source"] == "provider" and (p["status"] or "").lower() == "success":
                o[2] = min(p["ts"], p["ts"] if o[2] is None else o[2])
    names = {(True, True): "settled", (True, False): "unconfirmed", (False, True): "unrecorded", (False, False): "open"}
    want = [(order, *o, names[o[1] is not None, o[2] is not None]) for order, o in found.items()]
    assert collected(orders.order_payment_audit(spark, folder)) == sorted(want, key=str)


def kept(spark, folder):
    for row in table(spark, folder, "behavior_log"):
        fields = row["line"].rstrip(",").split(",")
        digits = fields[4].removeprefix("-") if len(fields) > 4 else ""
        if digits.isascii() and digits.isdigit() and 1_511_568_000 <= int(fields[4]) <= 1_512_345_600:
            yield fields[0], fields[3], int(fields[4]), str(dt.datetime.fromtimestamp(int(fields[4]), dt.timezone.utc).date())


def test_funnel_and_retention(spark, data_root):
    folder = os.path.join(data_root, "odd")
    days, active = defaultdict(lambda: defaultdict(list)), defaultdict(set)
    for user, kind, secs, day in kept(spark, folder):
        days[day][user].append((secs, kind))
        active[user].add(day)
    want = []
    for day, users in days.items():
        counts = [0, 0, 0]
        for steps in users.values():
            since = -1
            for place, kinds in enumerate((["pv"], ["cart", "fav"], ["buy"])):
                since = min((t for t, kind in steps if kind in kinds and t >= since), default=None)
                if since is None:
                    break
                counts[place] += 1
        want.append((day, *counts, counts[2] / counts[0] if counts[0] else None))
    assert sum(w[2] for w in want) > 0 and collected(behavior.daily_purchase_funnel(spark, folder)) == sorted(want, key=str)
    cohorts = defaultdict(lambda: defaultdict(int))
    for seen in active.values():
        for day in seen:
            cohorts[min(seen)][(dt.date.fromisoformat(day) - dt.date.fromisoformat(min(seen))).days] += 1
    want = [(c, n, by_day[0], k, k / by_day[0]) for c, by_day in cohorts.items() for n, k in by_day.items()]
    assert collected(behavior.user_retention(spark, folder)) == sorted(want, key=str)


def test_flows_between_cities(spark, data_root):
    folder = os.path.join(data_root, "odd")
    per_phone, moves = defaultdict(set), defaultdict(list)
    for s in table(spark, folder, "phone_stays"):
        if len(s["enter_time"]) == 14 and s["enter_time"].isdigit():
            per_phone[s["phone_hash"]].add((s["enter_time"], s["city_id"]))
    for phone, own in per_phone.items():
        own = sorted(own)
        for (_, a), (time, b) in zip(own, own[1:]):
            if a != b:
                moves[time[:8], a, b].append(phone)
    want = [(*k, len(v), len(set(v))) for k, v in moves.items()]
    assert collected(phones.city_flows(spark, folder)) == sorted(want, key=str)
