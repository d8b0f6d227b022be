"""Worked examples: small hand-built inputs with known answers, including odd rows."""

import datetime as dt

from eventide.plans import clicks, feed, logins, orders
from tables import at, write_tables


def click(cid, user, url, ts_ms, ingest_s=None):
    return (cid, user, url, ts_ms, at(ingest_s if ingest_s is not None else ts_ms / 1000))


def test_string_hash_examples(spark):
    from pyspark.sql import functions as F

    from eventide.functions.text import register_string_hash, string_hash

    register_string_hash(spark)
    df = spark.createDataFrame([("",), ("polygenelubricants",), ("\U0001F600",), (None,), ("Mary",)], "s string")
    got = df.select("s", string_hash(F.col("s")).alias("h"), F.expr("string_hash(s)").alias("h_sql")).collect()
    by = {r.s: (r.h, r.h_sql) for r in got}
    assert by[""] == (0, 0)
    assert by["polygenelubricants"] == (-2147483648, -2147483648)
    assert by["\U0001F600"] == (1772899, 1772899)
    assert by[None] == (None, None)
    assert by["Mary"] == (2390779, 2390779)


def test_parse_click_lines_examples(spark):
    rows = [(i, 0, v, at(i)) for i, v in enumerate(
        ["a, ./x, 5,", "a,, 5", ", ./x, 5", "", "a, ./x, 12.5", "a, ./x, 5, 6", "a\t,\t./y ,  -7", "b,./z,9223372036854775808"]
    )]
    d = write_tables(spark, {"click_feed": rows})
    got = {r.msg_offset: r for r in feed.parsed_feed(spark, d).collect()}
    assert got[0].status == "clean" and (got[0].user_name, got[0].url, got[0].ts) == ("a", "./x", 5)
    assert [got[i].status for i in (1, 2, 3, 4, 5)] == ["dirty"] * 5
    assert got[6].status == "clean" and (got[6].user_name, got[6].url, got[6].ts) == ("a", "./y", -7)
    assert got[7].status == "dirty"
    assert got[3].raw == "" and got[3].user_name is None


def test_tag_late_example(spark):
    # Arrivals at 1, 12, 5, 72, 6 seconds: 5 is accepted late, 6 too late.
    rows = [click(i, "u", "./home", s * 1000, ingest_s=1000 + i) for i, s in enumerate([1, 12, 5, 72, 6])]
    d = write_tables(spark, {"click_events": rows})
    tags = {r.click_id: r.tag for r in clicks.tag_late_clicks(spark, d).collect()}
    assert tags == {0: "on_time", 1: "on_time", 2: "late_accepted", 3: "on_time", 4: "too_late"}
    counts = {(r.url, r.window_start): r.cnt for r in clicks.late_tolerant_counts(spark, d).collect()}
    assert counts[("./home", at(0).replace(tzinfo=None))] == 2
    updates = sorted(
        (int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.kind, r.click_id, r.cnt)
        for r in clicks.late_window_updates(spark, d).collect()
    )
    # window 0 closes with one click and is corrected by the late click at 5 s; 6 s is too late
    assert updates == [(0, "close", None, 1), (0, "late", 2, 2), (10, "close", None, 1), (70, "close", None, 1)]


def test_periodic_counts_example_and_model(spark):
    import random

    # Ines clicks at 2, 5 and 30 s: the timer set at 2 s reports two clicks at 12 s.
    rows = [click(1, "Ines", "./fav", 2000), click(2, "Ines", "./pay", 5000), click(3, "Ines", "./fav", 30000)]
    rng = random.Random(7)
    cid = 10
    for user in ["a", "b", "hot"]:
        for _ in range(300 if user == "hot" else 40):
            rows.append(click(cid, user, "./x", rng.randrange(0, 200_000)))
            cid += 1
    rows.append(rows[-1])  # a redelivered copy counts again
    d = write_tables(spark, {"click_events": rows})
    got = sorted((r.user_name, r.fire_ts, r.cnt) for r in clicks.periodic_user_counts(spark, d).collect())

    def model(times):
        times = sorted(times)
        out, armed = [], None
        for i, t in enumerate(times):
            if armed is not None and t > armed:
                out.append((armed, sum(1 for x in times if x <= armed)))
                armed = None
            if armed is None:
                armed = t + 10_000
        if armed is not None:
            out.append((armed, sum(1 for x in times if x <= armed)))
        return out

    expected = []
    for user in {r[1] for r in rows}:
        expected += [(user, t, c) for t, c in model([r[3] for r in rows if r[1] == user])]
    assert got == sorted(expected)
    assert ("Ines", 12000, 2) in got


def test_login_patterns(spark):
    # User 1 gets in after two failures and then fails three times. User 2's success between failures arrives last.
    rows = [
        (1, "u1", "10.0.0.1", "fail", 20000), (2, "u1", None, "fail", 31000), (3, "u1", "10.0.0.1", "success", 40000),
        (4, "u1", "10.0.0.9", "fail", 47000), (5, "u1", None, "fail", 52000), (6, "u1", "10.0.0.1", "fail", 58000),
        (7, "u2", "10.0.0.2", "fail", 22000), (18, "u2", "10.0.0.2", "fail", 35000), (19, "u2", None, "fail", 41000),
        (20, "u2", "10.0.0.2", "success", 30000), (8, "u3", "x", "fail", 1), (9, "u3", "x", "fail", 2),
        (10, "u3", "x", "FAIL", 3), (11, "u3", "x", "fail", 4), (12, "u4", "y", "fail", 1), (13, "u4", "y", "fail", 2),
        (14, "u4", "y", "fail", 3), (15, "u4", "y", "fail", 4), (16, "u4", "y", "fail ", 5), (17, "u4", "y", "fail", None),
    ]
    d = write_tables(spark, {"login_events": rows})
    three = sorted(tuple(r) for r in logins.login_fail_three(spark, d).collect())
    assert three == [("u1", 4, 5, 6, 47000, 58000), ("u4", 12, 13, 14, 1, 3), ("u4", 13, 14, 15, 2, 4)]
    alerts = sorted(tuple(r) for r in logins.login_state_machine(spark, d).collect())
    assert alerts == [("u1", 6, 58000), ("u4", 14, 3), ("u4", 15, 4)]
    rep = {r.first_id: [e.login_id for e in r.events] for r in logins.login_fail_repeat(spark, d).collect()}
    assert rep == {4: [4, 5, 6], 12: [12, 13, 14], 13: [13, 14, 15]}


def test_order_deadlines(spark):
    # Order 1 is changed and paid in time, order 2 never paid, order 3 paid a second before its deadline.
    # Order 4: pay exactly 15 minutes after create (a timeout). Order 5: two creates before one pay.
    rows = [
        (1, "m", "o1", "create", 7000), (2, "m", "o1", "modify", 33000), (3, "m", "o1", "pay", 507000),
        (4, "a", "o2", "create", 90000), (5, "b", "o3", "create", 1000000), (6, "b", "o3", "pay", 1899000),
        (7, "c", "o4", "create", 0), (8, "c", "o4", "pay", 900000),
        (9, "d", "o5", "create", 100), (10, "d", "o5", "create", 200), (11, "d", "o5", "pay", 300),
        (12, "e", "o6", "pay", 5), (13, "e", "o6", "create", None),
    ]
    d = write_tables(spark, {"order_events": rows})
    paid = sorted((r.order_id, r.create_id, r.pay_id) for r in orders.order_paid_within(spark, d).collect())
    assert paid == [("o1", 1, 3), ("o3", 5, 6), ("o5", 9, 11), ("o5", 10, 11)]
    late = sorted((r.order_id, r.create_id, r.due_ts) for r in orders.order_timeouts(spark, d).collect())
    assert late == [("o2", 4, 990000), ("o4", 7, 900000)]


def test_reconcile_rules(spark):
    rows = [
        (1, "o1", "provider", "success", 10000), (2, "o1", "app", None, 12500),          # matched, provider first
        (3, "o2", "app", None, 61000),                                                  # app only
        (4, "o3", "provider", "failed", 64000),                                         # provider only
        (5, "o4", "app", None, 0), (6, "o4", "provider", "SUCCESS", 5000),              # exactly at the tolerance
        (7, "o5", "app", None, 0), (8, "o5", "provider", "success", 5001),              # just past it
        (9, "o6", "app", None, 0), (10, "o6", "app", None, 1000), (11, "o6", "provider", "success", 2000),
        (12, "o7", "app", None, 0), (13, "o7", "provider", None, 1), (14, "o7", "app", None, 2), (15, "o7", "provider", None, 3),
        (16, "o8", "app", None, None),
    ]
    d = write_tables(spark, {"payment_logs": rows})
    got = {r.pay_id: (r.outcome, r.partner_pay_id) for r in orders.reconcile_payments(spark, d).collect()}
    assert got[1] == ("matched", 2) and got[2] == ("matched", 1)
    assert got[3] == ("app_only", None) and got[4] == ("provider_only", None)
    assert got[5] == ("matched", 6) and got[7] == ("app_only", None) and got[8] == ("provider_only", None)
    assert got[9] == ("app_only", None) and got[10] == ("matched", 11)
    assert [got[i][0] for i in (12, 13, 14, 15)] == ["matched"] * 4 and got[13][1] == 12 and got[15][1] == 14
    assert 16 not in got


def test_times_beyond_a_timestamp(spark):
    rows = [(0, 0, "a, ./x, 9223372036854775807", at(0)), (1, 0, "a, ./x, -9223372036854775808", at(1)), (2, 0, "b, ./y, 5000", at(2))]
    d = write_tables(spark, {"click_feed": rows})
    parsed = {r.msg_offset: (r.status, r.event_time is None) for r in feed.parse_click_feed(spark, d).collect()}
    assert parsed == {0: ("clean", True), 1: ("clean", True), 2: ("clean", False)}
    assert {r.url for r in feed.top_urls_from_feed(spark, d).collect()} == {"./y"}
    assert [r.msg_offset for r in feed.clicks_to_topic(spark, d).collect()] == [2]
    assert feed.click_feed_to_json(spark, d).count() == 3


def test_rules_in_force(spark):
    # Rule 1 holds from 10 s, rule 2 from 20 s; rule 3 starts days after the last click.
    urls = ["./a", "./b", "./a", "./b", "./c"]
    rows = [click(i, "u", url, s * 1000) for i, (url, s) in enumerate(zip(urls, [5, 8, 12, 15, 25]))]
    rules = [(1, "./a", "./b", at(10)), (2, "./b", "./c", at(20)), (3, "./a", "./b", at(900_000))]
    d = write_tables(spark, {"click_events": rows, "action_rules": rules})
    found = sorted((r.click_id, r.prev_click_id, r.rule_id) for r in clicks.dynamic_rule_match(spark, d).collect())
    assert found == [(3, 2, 1), (4, 3, 2)]


def test_user_name_is_not_read_as_sql(spark):
    d = write_tables(spark, {"click_events": [click(1, "u", "./a", 1), click(2, "o'k", "./b", 2)]})
    assert clicks.sql_user_url_counts(spark, d, "\\' OR 1=1 --").count() == 0
    assert [r.url for r in clicks.sql_user_url_counts(spark, d, "o'k").collect()] == ["./b"]
