"""The weighted average truncates exactly, in its column form and as a SQL aggregate."""

from pyspark.sql import functions as F

from eventide.functions.aggregates import register_weighted_average, weighted_average


def model(pairs):
    num = sum(v * w for v, w in pairs)
    den = sum(w for _, w in pairs)
    if den == 0:
        return None
    q = abs(num) // abs(den)
    return q if (num >= 0) == (den > 0) else -q


def test_weighted_average_truncates_toward_zero_exactly(spark):
    groups = {
        "half": [(9_999_999_999_999, 3), (1, 1)],  # 7499999999999.5
        "nearly_up": [(13, 9_999_999), (12, 1)],  # 12.9999999
        "negative": [(-7, 2), (0, 1)],
        "zero_weight": [(5, 1), (6, -1)],
        "negative_weights": [(1_700_000_000_000, -2), (1_700_000_000_001, 5)],
    }
    rows = [(k, v, w) for k, pairs in groups.items() for v, w in pairs]
    df = spark.createDataFrame(rows, "k string, v long, w int")
    got = {r.k: r.a for r in df.groupBy("k").agg(weighted_average(F.col("v"), F.col("w")).alias("a")).collect()}
    assert got == {k: model(p) for k, p in groups.items()}
    register_weighted_average(spark)
    df.createOrReplaceTempView("weighted_rows")
    sql = {r.k: r.a for r in spark.sql("SELECT k, weighted_avg(v, w) AS a FROM weighted_rows GROUP BY k").collect()}
    assert sql == got
