"""Writers to external stores through clients the caller provides.

Each executor task builds its own client (`client_factory()`), writes its
partition in bulk requests and closes the client. Rows reach the task as
Arrow batches (`mapInArrow`), not as pickled rows one at a time. Writes are
idempotent by construction (hash fields are overwritten, documents carry
deterministic ids, deliveries carry (partition, sequence) ids), so task
retries and re-run micro-batches replace rather than add. Each task returns
one summary row (partition, requests, rows); only those reach the driver.
Without a server, `eventide.sinks.values` keeps the same data as tables.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY = "partition int, requests bigint, rows bigint"


def _with_retry(send: Callable[[], None], retries: int, backoff: float) -> None:
    for attempt in range(retries + 1):
        try:
            send()
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(backoff * (2**attempt))


def _partition_id() -> int:
    ctx = TaskContext.get()
    return ctx.partitionId() if ctx is not None else 0


def _in_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[dict]]:
    """Rows of the task's Arrow batches as dicts, in lists of `size` (the last may be shorter)."""
    chunk: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            chunk.append(row)
            if len(chunk) == size:
                yield chunk
                chunk = []
    if chunk:
        yield chunk


def _run_per_task(df: DataFrame, send_task: Callable[[Iterator[pa.RecordBatch], int], tuple[int, int]]) -> dict:
    """Run `send_task(batches, partition)` once per partition; totals of the per-task summaries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pid = _partition_id()
        requests, rows = send_task(batches, pid)
        yield pa.RecordBatch.from_pydict(
            {"partition": [pid], "requests": [requests], "rows": [rows]},
            schema=pa.schema([("partition", pa.int32()), ("requests", pa.int64()), ("rows", pa.int64())]),
        )

    total = df.mapInArrow(run, SUMMARY).agg(F.sum("requests").alias("requests"), F.sum("rows").alias("rows")).first()
    return {"requests": total["requests"] or 0, "rows": total["rows"] or 0}


def write_hash(df: DataFrame, hash_name: str, field_col: str, value_col: str, client_factory, pipeline_size: int = 500) -> dict:
    """HSET hash_name field value for each row, pipelined. Feed one row per field (latest value)."""

    def send_task(batches, pid):
        client = client_factory()
        requests = rows = 0
        try:
            for chunk in _in_chunks(batches, pipeline_size):
                client.hset_many(hash_name, [(r[field_col], r[value_col]) for r in chunk])
                requests, rows = requests + 1, rows + len(chunk)
        finally:
            client.close()
        return requests, rows

    return _run_per_task(df.select(field_col, value_col), send_task)


def write_documents(
    df: DataFrame, index: str, id_col: str, body_col: str, client_factory, bulk_size: int = 500, retries: int = 3, backoff: float = 0.5
) -> dict:
    """Index one document per row under its id (JSON body), in bulk requests with retry."""

    def send_task(batches, pid):
        client = client_factory()
        requests = rows = 0
        try:
            for chunk in _in_chunks(batches, bulk_size):
                docs = [(r[id_col], r[body_col]) for r in chunk]
                _with_retry(lambda: client.bulk_index(index, docs), retries, backoff)
                requests, rows = requests + 1, rows + len(chunk)
        finally:
            client.close()
        return requests, rows

    return _run_per_task(df.select(id_col, body_col), send_task)


def deliver_in_groups(df: DataFrame, group_size: int, client_factory, batch_id: int = 0, retries: int = 3, backoff: float = 0.5) -> dict:
    """Deliver rows in groups of `group_size`, flushing each partition's partial tail.

    Each group carries the id (batch_id, partition, sequence); a receiver that
    keeps delivered ids makes retries and replays exactly-once in effect.
    Nothing is buffered across tasks, so a lost executor loses no rows: its
    task is re-run and re-sends the same ids. A client may offer `commit()`,
    called once after a task's last group was delivered, to publish what the
    task sent as one unit. Returns the number of groups and rows delivered.
    """

    def send_task(batches, pid):
        client = client_factory()
        seq = rows = 0
        try:
            for group in _in_chunks(batches, group_size):
                gid = (batch_id, pid, seq)
                _with_retry(lambda: client.deliver(gid, group), retries, backoff)
                seq, rows = seq + 1, rows + len(group)
            commit = getattr(client, "commit", None)
            if commit is not None:
                commit()
        finally:
            client.close()
        return seq, rows

    return _run_per_task(df, send_task)
