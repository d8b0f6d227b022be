"""Per-task resources: set a resource up once per task, map rows with it, tear it down."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame


def map_with_resource(
    df: DataFrame,
    setup: Callable[[int], object],
    fn: Callable[[object, pd.DataFrame, int], pd.DataFrame],
    teardown: Callable[[object], None],
    schema: str,
) -> DataFrame:
    """`mapInPandas` with `setup(partition_id)` before the first batch and `teardown` after the last.

    Teardown runs even when mapping fails, so connections and files are
    closed on task retries too. `fn(resource, batch, partition_id)` maps one
    Arrow batch.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx is not None else -1
        resource = setup(pid)
        try:
            for pdf in batches:
                yield fn(resource, pdf, pid)
        finally:
            teardown(resource)

    return df.mapInPandas(run, schema)
