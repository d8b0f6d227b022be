"""Payment reconciliation as a stream, with outcomes emitted as soon as they are final.

Per order, notices are buffered in Spark's state store until the watermark
passes their time, so that they are stepped in (ts, pay_id) order whatever
their arrival order. The step is the batch rule (`eventide.operators.reconcile`):
one waiting notice; a notice of the other source within the tolerance matches
it; a notice of the same source replaces it; a waiting notice whose deadline
(its ts + tolerance) passes unmatched is emitted then, as app-only or
provider-only. Event-time timers at the buffered notices' times and at the
waiting notice's deadline drive the steps, so every outcome is emitted once,
when the watermark shows it can no longer change.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

NOTICE = "pay_id long, source string, ts long"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
OUTCOMES = "pay_id long, order_id string, source string, outcome string, partner_pay_id long"


BOOK = f"pending array<struct<{NOTICE.replace(' long', ': long').replace(' string', ': string')}>>, waiting struct<{NOTICE.replace(' long', ': long').replace(' string', ': string')}>"


class _Reconciler(StatefulProcessor):
    """Per order, one state value: the buffered notices and the waiting notice.

    Each state or timer call is a round trip to the JVM, so a batch of input
    costs one read, one write and one timer (at its latest notice), and a
    firing one read and one write; a firing steps every buffered notice the
    watermark has passed, not only those at its own time.
    """

    def __init__(self, tolerance: int, left_source: str, left_label: str, right_label: str):
        self.tolerance = tolerance
        self.left_source = left_source
        self.labels = (left_label, right_label)

    def init(self, handle) -> None:
        self.handle = handle
        self.book = handle.getValueState("book", BOOK)

    def _load(self):
        if not self.book.exists():
            return [], None
        pending, waiting = self.book.get()
        return [tuple(n) for n in (pending or [])], (tuple(waiting) if waiting is not None else None)

    def _unmatched(self, order_id, notice) -> tuple:
        label = self.labels[0] if notice[1] == self.left_source else self.labels[1]
        return (notice[0], order_id, notice[1], label, None)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pending, waiting = self._load()
        latest = None
        for pdf in rows:
            new = list(zip(pdf["pay_id"].tolist(), pdf["source"].tolist(), pdf["ts"].tolist()))
            pending.extend(new)
            top = max(n[2] for n in new)
            latest = top if latest is None else max(latest, top)
        self.book.update((pending, waiting))
        if latest is not None:
            self.handle.registerTimer(int(latest))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        order_id = key[0]
        # every notice with ts below the watermark has arrived (later ones are dropped as late)
        upto = max(expiredTimerInfo.getExpiryTimeInMs(), timerValues.getCurrentWatermarkInMs() - 1)
        pending, waiting = self._load()
        pending.sort(key=lambda n: (n[2], n[0]))
        ready = [n for n in pending if n[2] <= upto]
        rest = [n for n in pending if n[2] > upto]
        out = []
        for n in ready:
            if waiting is not None and n[2] > waiting[2] + self.tolerance:
                out.append(self._unmatched(order_id, waiting))
                waiting = None
            if waiting is not None and waiting[1] != n[1]:
                out.append((waiting[0], order_id, waiting[1], "matched", n[0]))
                out.append((n[0], order_id, n[1], "matched", waiting[0]))
                waiting = None
            else:
                if waiting is not None:
                    out.append(self._unmatched(order_id, waiting))
                waiting = n
        if waiting is not None and waiting[2] + self.tolerance < upto and not any(n[2] <= waiting[2] + self.tolerance for n in rest):
            out.append(self._unmatched(order_id, waiting))
            waiting = None
        if rest or waiting is not None:
            self.book.update((rest, waiting))
            if waiting is not None:
                self.handle.registerTimer(int(waiting[2] + self.tolerance) + 1)
        else:
            self.book.clear()
        if out:
            yield pd.DataFrame(out, columns=["pay_id", "order_id", "source", "outcome", "partner_pay_id"]).astype(
                {"partner_pay_id": "Int64"}
            )

    def close(self) -> None:
        return None


def reconcile_stream(
    payments: DataFrame, tolerance: int = 5_000, delay: str = "10 seconds",
    left_source: str = "app", left_label: str = "app_only", right_label: str = "provider_only",
) -> DataFrame:
    """Streaming outcomes per notice (pay_id, order_id, source, outcome, partner_pay_id).

    `delay` bounds how late a notice may arrive behind the latest notice time;
    later ones are dropped as late by the stream. The stateful API needs the
    RocksDB state store, which this sets for the session's streams.
    """
    payments.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    timed = payments.where(F.col("ts").isNotNull()).withColumn("_et", F.timestamp_millis("ts")).withWatermark("_et", delay)
    return (
        timed.select("order_id", "pay_id", "source", "ts", "_et")
        .groupBy("order_id")
        .transformWithStateInPandas(_Reconciler(tolerance, left_source, left_label, right_label), OUTCOMES, "Append", "EventTime")
    )
