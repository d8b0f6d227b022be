"""Views per user in sliding windows: exact at every border, without a row per window and user."""

import re
from collections import defaultdict

from eventide.operators.windows import PANE_BLOCK, hop_distinct_stats

SIZE, SLIDE = 10_000, 2_000
BORDER = SIZE * PANE_BLOCK


def test_users_are_counted_once_in_each_window_and_rows_stay_per_pane(spark, capsys):
    times = [-1, 0, 1_999, 2_000, 9_999, 10_000, 30_000, *range(BORDER - 11_000, BORDER + 11_000, 1_700)]
    rows = [(user, t + shift) for user, shift in (("ann", 0), ("bob", 4_000), ("cy", -BORDER)) for t in times]
    found = hop_distinct_stats(spark.createDataFrame(rows, "user string, ts long"), "ts", SIZE, SLIDE, "user")

    users = defaultdict(list)
    for user, ts in rows:
        for start in range(ts // SLIDE * SLIDE, ts - SIZE, -SLIDE):
            users[start].append(user)
    want = {start: (len(seen), len(set(seen)), len(seen) / len(set(seen))) for start, seen in users.items()}
    got = found.selectExpr("unix_millis(window_start)", "unix_millis(window_end)", "pv", "uv", "views_per_user").collect()
    assert {row[0]: tuple(row[2:]) for row in got} == want
    assert len(got) == len(want) and all(row[1] == row[0] + SIZE for row in got)

    found.explain()
    after_windows = capsys.readouterr().out.split("Generate explode")[0]  # plans are printed from their last step down
    shuffled_by = re.findall(r"hashpartitioning\(([^)]*)\)", after_windows)
    assert shuffled_by and not any("user#" in keys for keys in shuffled_by)
