"""Order and payment jobs against plain sequential models of their rules, on random inputs.

The inputs are made up for the test: a few orders with many notices and
events at close, equal and far-apart times, so that every rule is exercised.
"""

import random

from eventide.plans import orders
from tables import write_tables


def reconcile_model(rows, tolerance=5_000):
    """One waiting notice per order; meet, expire or replace it in (ts, pay_id) order."""
    out = {}
    by_order = {}
    for r in rows:
        by_order.setdefault(r[1], []).append(r)
    for notices in by_order.values():
        waiting = None
        for pay_id, _, source, _, ts in sorted(notices, key=lambda r: (r[4], r[0])):
            if waiting is not None and ts > waiting[2] + tolerance:
                waiting = None  # expired first, unmatched
            if waiting is not None and waiting[1] != source:
                out[pay_id] = ("matched", waiting[0])
                out[waiting[0]] = ("matched", pay_id)
                waiting = None
            else:
                waiting = (pay_id, source, ts)  # a same-source waiter is replaced, unmatched
        for pay_id, _, source, _, _ in notices:
            out.setdefault(pay_id, ("app_only" if source == "app" else "provider_only", None))
    return out


def test_reconcile_matches_sequential_model(spark):
    rng = random.Random(17)
    rows, pid = [], 0
    for o in range(40):
        t = rng.randrange(0, 50_000)
        for _ in range(rng.randrange(1, 12)):
            t += rng.choice([0, 0, 1, 2_000, 4_999, 5_000, 5_001, 20_000])
            rows.append((pid, f"o{o}", rng.choice(["app", "provider"]), rng.choice([None, "success", "SUCCESS"]), t))
            pid += 1
    d = write_tables(spark, {"payment_logs": rows})
    got = {r.pay_id: (r.outcome, r.partner_pay_id) for r in orders.reconcile_payments(spark, d).collect()}
    assert got == reconcile_model(rows)


def deadline_model(rows, deadline=900_000):
    """For each create, the first later pay of its order in (ts, event_id) order, paid when within the deadline."""
    paid, late = {}, {}
    by_order = {}
    for r in rows:
        by_order.setdefault(r[2], []).append(r)
    for events in by_order.values():
        events = sorted(events, key=lambda r: (r[4], r[0]))
        for i, (eid, _, _, kind, ts) in enumerate(events):
            if kind != "create":
                continue
            nxt = next((e for e in events[i + 1:] if e[3] == "pay"), None)
            if nxt is not None and nxt[4] - ts < deadline:
                paid[eid] = nxt[0]
            else:
                late[eid] = ts + deadline
    return paid, late


def test_order_deadlines_match_sequential_model(spark):
    rng = random.Random(5)
    rows, eid = [], 0
    for o in range(50):
        t = rng.randrange(0, 10_000)
        for _ in range(rng.randrange(1, 8)):
            t += rng.choice([0, 1, 60_000, 899_999, 900_000, 900_001, 2_000_000])
            rows.append((eid, f"u{o % 7}", f"o{o}", rng.choice(["create", "create", "modify", "pay"]), t))
            eid += 1
    d = write_tables(spark, {"order_events": rows})
    paid, late = deadline_model(rows)
    assert {r.create_id: r.pay_id for r in orders.order_paid_within(spark, d).collect()} == paid
    assert {r.create_id: r.due_ts for r in orders.order_timeouts(spark, d).collect()} == late
