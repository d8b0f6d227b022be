"""Writers to external stores, driven with stand-in clients that record requests as files.

Executors run in other processes, so the stand-ins write each request to a
folder the test reads afterwards instead of keeping it in memory.
"""

import json
import os
import sys
import tempfile
import uuid

from pyspark import cloudpickle

from eventide.sinks.external import deliver_in_groups, write_documents, write_hash
from eventide.sinks.values import deliver_groups, put_values, stored_values


def recording_client(folder, fail_first=False):
    """Stand-in for a key-value or search client: one JSON file per request."""

    class RecordingClient:
        def __init__(self):
            self.failed = False

        def _record(self, kind, payload):
            if fail_first and not self.failed:
                self.failed = True
                raise ConnectionError("made-up transient failure for the test")
            with open(os.path.join(folder, f"{kind}-{uuid.uuid4().hex}.json"), "w") as fh:
                json.dump(payload, fh)

        def hset_many(self, name, pairs):
            self._record("hset", {"name": name, "pairs": pairs})

        def bulk_index(self, index, docs):
            self._record("bulk", {"index": index, "docs": docs})

        def close(self):
            return None

    return RecordingClient()


# Executors cannot import this test module, so its functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _requests(folder, kind):
    out = []
    for f in sorted(os.listdir(folder)):
        if f.startswith(kind):
            with open(os.path.join(folder, f)) as fh:
                out.append(json.load(fh))
    return out


def test_hash_writes_are_pipelined_and_complete(spark):
    folder = tempfile.mkdtemp(prefix="eventide-hash-")
    df = spark.createDataFrame([(f"u{i}", f"./prod?id={i}") for i in range(23)], "user_name string, url string").repartition(2)
    write_hash(df, "clicks", "user_name", "url", lambda: recording_client(folder), pipeline_size=5)
    reqs = _requests(folder, "hset")
    assert all(len(r["pairs"]) <= 5 for r in reqs)
    assert sorted(tuple(p) for r in reqs for p in r["pairs"]) == sorted((f"u{i}", f"./prod?id={i}") for i in range(23))


def test_document_bulk_requests_retry_after_a_failure(spark):
    folder = tempfile.mkdtemp(prefix="eventide-docs-")
    df = spark.createDataFrame([(f"click-{i}", json.dumps({"u": i})) for i in range(7)], "doc_id string, body string").coalesce(1)
    write_documents(df, "clicks", "doc_id", "body", lambda: recording_client(folder, fail_first=True), bulk_size=3, backoff=0.0)
    reqs = _requests(folder, "bulk")
    assert [len(r["docs"]) for r in reqs if r] and sorted(d[0] for r in reqs for d in r["docs"]) == sorted(
        f"click-{i}" for i in range(7)
    )


def test_grouped_delivery_flushes_tails_and_replaces_on_rerun(spark):
    folder = tempfile.mkdtemp(prefix="eventide-groups-")
    rows = spark.createDataFrame([(i,) for i in range(25)], "n long")
    for partitions in (5, 2):  # the second run has fewer partitions than the first
        deliver_groups(rows.repartition(partitions), 10, folder)
    groups = spark.read.parquet(folder).collect()
    assert sorted(r.n for g in groups for r in g.rows) == list(range(25))
    by_partition = {p: sorted((g.group_no, len(g.rows)) for g in groups if g.partition_id == p) for p in (0, 1)}
    for sizes in by_partition.values():
        assert [n for n, _ in sizes] == list(range(len(sizes))) and all(k == 10 for _, k in sizes[:-1]) and 0 < sizes[-1][1] <= 10


def test_groups_for_a_server_carry_ids_that_a_retry_repeats(spark):
    folder = tempfile.mkdtemp(prefix="eventide-server-")
    for _ in range(2):
        deliver_in_groups(spark.range(25).repartition(2), 10, lambda: GroupFiles(folder), backoff=0.0)
    groups = [json.load(open(os.path.join(folder, f))) for f in os.listdir(folder)]
    assert sorted(r["id"] for rows in groups for r in rows) == list(range(25)) and max(map(len, groups)) == 10


class GroupFiles:
    """A receiver that keeps each group under its id."""

    def __init__(self, folder):
        self.folder = folder

    def deliver(self, gid, rows):
        with open(os.path.join(self.folder, "-".join(map(str, gid))), "w") as f:
            json.dump(rows, f)

    def close(self):
        pass


def test_later_values_replace_earlier_ones(spark):
    folder = tempfile.mkdtemp(prefix="eventide-values-")
    for rows in ([("a", "1"), ("b", None)], [("a", None), ("c", "3")]):
        put_values(spark.createDataFrame(rows, "k string, v string"), "h", "k", "v", folder)
    put_values(spark.createDataFrame([("a", "9")], "k string, v string"), "other", "k", "v", folder)
    assert {r.key: r.value for r in stored_values(spark, folder, "h").collect()} == {"a": None, "b": None, "c": "3"}
