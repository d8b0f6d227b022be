"""Payment reconciliation: pair notices of two sources per order within a tolerance.

Per order, notices are processed in (ts, id) order with at most one waiting
notice. A notice meets a waiting notice of the other source within the
tolerance: both match and nothing waits. A waiting notice past its deadline
expires unmatched; a waiting notice of the same source is replaced and stays
unmatched; otherwise the new notice waits. Leftovers are unmatched.

After any notice, the only possible waiter is that notice itself, so notice
i pairs with i-1 exactly when i-1 still waits and `ok(i)` holds (other source,
within tolerance); i-1 waits unless it paired with i-2. Within a run of
consecutive `ok` positions starting at a, pairs therefore alternate: i pairs
with i-1 when i - a is even. That is plain window arithmetic (lag, a running
run id and a row number), so reconciliation needs no per-order Python state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reconcile(
    df: DataFrame, key: str, source: str, ts: str, row_id: str, tolerance: int, left_source: str, left_label: str, right_label: str
) -> DataFrame:
    """Add `outcome` ('matched', `left_label` or `right_label`) and `partner_<row_id>`."""
    w = Window.partitionBy(key).orderBy(ts, row_id)
    ok = (
        F.lag(source).over(w).isNotNull()
        & (F.lag(source).over(w) != F.col(source))
        & (F.col(ts) <= F.lag(ts).over(w) + tolerance)
    )
    staged = df.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    staged = staged.withColumn("_run", F.sum(F.when(~F.col("_ok"), 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    w_run = Window.partitionBy(key, "_run").orderBy(ts, row_id)
    staged = staged.withColumn("_pos", F.row_number().over(w_run) - 1)
    # _pos counts from the run's first row, which is not ok; ok rows sit at _pos >= 1.
    staged = staged.withColumn("_pairs_prev", F.col("_ok") & (F.col("_pos") % 2 == 1))
    partner_col = f"partner_{row_id}"
    staged = (
        staged.withColumn("_prev_id", F.lag(row_id).over(w))
        .withColumn("_next_id", F.lead(row_id).over(w))
        .withColumn("_next_pairs", F.coalesce(F.lead("_pairs_prev").over(w), F.lit(False)))
    )
    partner = F.when(F.col("_pairs_prev"), F.col("_prev_id")).when(F.col("_next_pairs"), F.col("_next_id"))
    outcome = (
        F.when(F.col("_pairs_prev") | F.col("_next_pairs"), F.lit("matched"))
        .when(F.col(source) == left_source, F.lit(left_label))
        .otherwise(F.lit(right_label))
    )
    return staged.withColumn("outcome", outcome).withColumn(partner_col, partner).drop(
        "_ok", "_run", "_pos", "_pairs_prev", "_prev_id", "_next_id", "_next_pairs"
    )
