"""Aggregate expressions defined by this library.

`weighted_average` is the JVM-side form used by jobs: built-in partial
aggregates (map-side combine) with exact DECIMAL sums. `register_weighted_average`
also exposes the same aggregate to SQL as a grouped-aggregate pandas UDF, for
SQL users; it is slower (Arrow transfer to Python) and meant for ad hoc use.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def weighted_average(value: Column, weight: Column) -> Column:
    """sum(value * weight) / sum(weight) as BIGINT, truncated toward zero; null when the weights sum to 0.

    Both sums are exact DECIMAL(38,0): epoch milliseconds times weights
    overflow BIGINT after a few million rows.
    """
    num = F.sum(value.cast("decimal(38,0)") * weight.cast("decimal(38,0)"))
    den = F.sum(weight.cast("decimal(38,0)"))
    # The remainder takes the dividend's sign, so num - num % den is the
    # truncated multiple of den and the division below is exact (a decimal
    # quotient rounded to a few places could round up to the next integer).
    truncated = (num - num % den) / den
    return F.when(den != 0, truncated).cast("bigint")


def _weighted_average_py(value: pd.Series, weight: pd.Series) -> float | None:
    mask = value.notna() & weight.notna()
    num = sum(int(v) * int(w) for v, w in zip(value[mask], weight[mask]))
    den = sum(int(w) for w in weight[mask])
    if den == 0:
        return None
    q = abs(num) // abs(den)
    return q if (num >= 0) == (den > 0) else -q


def register_weighted_average(spark: SparkSession, name: str = "weighted_avg") -> None:
    """Register `name(value BIGINT, weight INT) -> BIGINT` as a SQL aggregate (Python, exact integers)."""
    udaf = F.pandas_udf(_weighted_average_py, "bigint")
    spark.udf.register(name, udaf)
