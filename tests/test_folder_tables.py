"""A table stored as a folder of files streams like the same table stored as one file."""

import pytest

from eventide.plans import streams
from eventide.sources.schemas import BY_NAME
from tables import at, write_tables

# All rows are made up for these tests.
CLICKS = [(1, "ann", "./a", 1_000, at(2)), (2, "ann", "./b", 2_000, at(3)), (3, "bob", "./a", 3_000, at(4)), (4, "ann", "./pay", 14_000, at(15))]
PHONES = [(phone, "g1", "c1", "n1", 5, f"2024010108{minute}00", "20240101090000", "20240101") for phone, minute in (("A1", 10), ("B2", 20), ("A1", 30))]
GIFTS = [("h1", "f1", 2, "2024-01-01 08:01:00"), ("h1", "f1", 3, "2024-01-01 08:02:00"), ("h1", "f2", 1, "2024-01-01 08:03:00")]
PAYMENTS = [(1, "o1", "app", "ok", 1_000, at(2)), (2, "o1", "provider", "ok", 2_000, at(3)), (3, "o2", "app", "ok", 3_000, at(4))]
JOBS = [
    (streams.cdc_route, {"change_records": [(1, '{"table": "user_info"}'), (2, '{"table": "orders"}'), (3, "no object")]}, 3),
    (streams.count_changelog_stream, {"click_events": CLICKS}, 6),
    (streams.city_distinct_phones, {"phone_stays": PHONES}, 2),
    (streams.early_url_counts_stream, {"click_events": CLICKS}, 26),
    (streams.gift_window_totals, {"gift_records": GIFTS}, 2),
    (streams.global_top_users_stream, {"click_events": CLICKS}, 2),
    (streams.login_attack_incidents, {"login_events": [(i, "ann", "10.0.0.1", "fail", 1_000 * i) for i in range(1, 5)]}, 1),
    (streams.rule_match_outcomes, {"click_events": CLICKS, "action_rules": [(1, "./a", "./b", at(0))]}, 1),
    (streams.reconcile_payments_stream, {"payment_feed": PAYMENTS}, 3),
]


@pytest.mark.parametrize("job, tables, size", JOBS, ids=lambda value: getattr(value, "__name__", ""))
def test_a_folder_of_files_gives_the_rows_of_a_single_file(spark, job, tables, size):
    single, folders = write_tables(spark, tables), write_tables(spark, {})
    for name, rows in tables.items():
        spark.createDataFrame(rows, BY_NAME[name]).repartition(2).write.parquet(f"{folders}/{name}.parquet")
    want = sorted(map(str, job(spark, single).collect()))
    assert len(want) == size
    assert sorted(map(str, job(spark, folders).collect())) == want
