"""Jobs over the wide-column store against plain models, on made-up cells."""

import random
from collections import defaultdict

import pytest

from eventide.plans import cells
from tables import write_tables

CELLS = [("info", "name"), ("info", "city"), ("stats", "visits"), ("info", "email"), ("info:name", None), ("info", None), (None, "name")]


@pytest.fixture(scope="module")
def folder(spark):
    rng = random.Random(6)
    keys = ["cfg#global"] * 4 + [f"user#{i}" for i in range(12)]
    log = []
    for i in range(900):
        op = rng.choice(["put"] * 8 + ["delete_cell", "delete_row"])
        family, qualifier = (None, None) if op == "delete_row" else rng.choice(CELLS)
        value = rng.choice(["x", "y", "", None, f"v{i}"]) if op == "put" else None
        log.append((i, rng.choice(keys), family, qualifier, rng.randrange(60), value, op))
    wide = [("user#1", ("n",), ("c", None)), ("user#2", None, None), ("only#wide", None, ("c", "3"))]
    return write_tables(spark, {"cell_mutations": log, "wide_rows": wide}), log, wide


def test_latest_puts_are_merged_into_wide_rows(spark, folder):
    path, log, wide = folder
    latest = defaultdict(dict)
    for number, key, family, qualifier, ts, value, op in sorted(log, key=lambda m: (m[4], m[0])):
        if op == "put" and (family, qualifier) in CELLS[:3]:
            latest[key][CELLS.index((family, qualifier))] = value
    target = {key: (first, second) for key, first, second in wide}
    want = []
    for key in {*target, *latest}:
        first, second = target.get(key, (None, None))
        new = latest.get(key, {})
        q1, q2, q3 = [*(first or [None]), *(second or [None, None])]
        families = ((new.get(0, q1),) if first or 0 in new else None, (new.get(1, q2), new.get(2, q3)) if second or 1 in new or 2 in new else None)
        want.append((key, *families))
    found = [(r.rowkey, r.family1 and tuple(r.family1), r.family2 and tuple(r.family2)) for r in cells.write_wide_rows(spark, path).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def versions(log, limits):
    """The surviving versions of each cell, newest first."""
    rows, alone, puts = defaultdict(lambda: -1), defaultdict(lambda: -1), defaultdict(dict)
    for number, key, family, qualifier, ts, value, op in log:
        if op == "delete_row":
            rows[key] = max(rows[key], ts)
        if op == "delete_cell":
            alone[key, family, qualifier] = max(alone[key, family, qualifier], ts)
    for number, key, family, qualifier, ts, value, op in sorted(log):
        if op == "put" and ts > max(rows[key], alone[key, family, qualifier]):
            puts[key, family, qualifier][ts] = value
    return {cell: sorted(found.items(), reverse=True)[: limits.get(cell[1])] for cell, found in puts.items()}


def test_versions_lookups_and_scans(spark, folder):
    # only cells with a family and a qualifier, as the store has them
    _, log, wide = folder
    log = [m for m in log if m[6] == "delete_row" or (m[2], m[3]) in CELLS[:4]]
    path = write_tables(spark, {"cell_mutations": log, "wide_rows": [*wide, ("cfg#global", None, None), ("user#7", None, None)]})
    kept = versions(log, cells.MAX_VERSIONS)
    want = [(*cell, ts, value, rank) for cell, found in kept.items() for rank, (ts, value) in enumerate(found, 1)]
    order = lambda rows: sorted(map(tuple, rows), key=str)
    assert order(cells.apply_cell_mutations(spark, path).collect()) == order(want)
    some = [w[:5] for w in want if "user#1" <= w[0] < "user#3"]
    assert some and order(cells.scan_cell_range(spark, path, "user#1", "user#3").collect()) == order(some)
    keys = ["user#1", "user#2", "only#wide", "cfg#global", "user#7"]
    current = {cell: found[0][1] for cell, found in kept.items() if found}
    want = [(key, *cell, current.get((key, *cell)) or "") for key in keys for cell in cells.REQUESTED_CELLS]
    assert any(w[3] for w in want) and order(cells.lookup_cells(spark, path).collect()) == order(want)
