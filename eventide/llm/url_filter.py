"""URL filtering by host and path rules, and by character models of accepted and rejected URLs.

The URLs that the rules decide train two variable-order Markov models, one of
accepted and one of rejected URLs: the chance of a character after the `order`
characters before it, smoothed with its chance after fewer of them. A URL
without a rule is judged by the mean difference of its characters' log chances,
from the host to the end of the URL.
The cut-off lies between the averages of the two training classes, nearer to
the one that varies less. All of it is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import written
from eventide.sources.tables import table_path

#: (verdict, host, path): a rule holds for the host and its subdomains, for paths that start with the rule's.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Stands before and after a URL in the models; URLs have no line breaks.
EDGE = "\n"


def host_of(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?`, `#` or the end, with A-Z lower-cased; empty without one."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(found, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def address_of(url: Column) -> Column:
    """The host and all that follows it, also the query and the fragment."""
    return F.concat(host_of(url), F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)://[^/?#]*(.*)", 1))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """struct(rule, verdict) of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, site, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(text: Column, order: int) -> Column:
    """Each character of a text, and its end, with the `order` characters before it."""
    padded = F.concat(F.lit(EDGE * order), text, F.lit(EDGE))
    return F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda i: F.substring(padded, i, F.lit(order + 1)))


def character_ratios(sites: DataFrame, order: int = 4, weight: float = 1.0) -> DataFrame:
    """(gram, ratio): log chance of a gram's last character among accepted less that among rejected texts.

    `sites` has (text, verdict); texts without a verdict add grams, but no
    counts. A context seen n times trusts its own counts with n parts and the
    next shorter context with `weight` parts.
    """
    count = lambda verdict: F.sum(F.when(F.col("verdict") == verdict, 1).otherwise(0))
    seen = sites.select("verdict", F.explode(_grams(F.col("text"), order)).alias("gram"))
    grams = written(seen.groupBy("gram").agg(count("allow").alias("a"), count("block").alias("r")), "url_filter")
    levels = F.explode(F.sequence(F.lit(1), F.lit(order + 1))).alias("level")
    parts = grams.select("gram", "a", "r", levels).withColumn("part", F.expr("right(gram, level)"))
    own = parts.groupBy("level", "part").agg(F.sum("a").alias("a"), F.sum("r").alias("r"))
    own = own.withColumn("context", F.expr("left(part, level - 1)"))
    around = own.groupBy("level", "context").agg(F.sum("a").alias("all_a"), F.sum("r").alias("all_r"))
    known = own.join(around, ["level", "context"]).drop("context")
    counts = parts.select("gram", "level", "part").join(known, ["level", "part"])
    by_level = F.sort_array(F.collect_list(F.struct("level", "a", "r", "all_a", "all_r")))

    def blend(chance: Column, c: Column) -> Column:
        mix = lambda n, total, shorter: (n + weight * shorter) / (total + weight)
        return F.struct(mix(c["a"], c["all_a"], chance["a"]).alias("a"), mix(c["r"], c["all_r"], chance["r"]).alias("r"))

    even = F.struct(F.lit(1 / 256).alias("a"), F.lit(1 / 256).alias("r"))
    ratio = F.aggregate(by_level, even, blend, lambda p: F.log(p["a"]) - F.log(p["r"]))
    return counts.groupBy("gram").agg(ratio.alias("ratio"))


def judge_urls(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    rules: Sequence[tuple[str, str, str]] = RULES,
    order: int = 4,
) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row of `pages`.

    The longest rule that fits a URL decides. Others are allowed if their score
    reaches the cut-off. URLs with nothing after `://` have no score and are
    allowed, and so are all URLs without a rule while the rules have accepted
    none or rejected none.
    """
    url = F.col(url_column)
    judged = pages.select(F.col(id_column).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"), address_of(url).alias("text"))
    judged = judged.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    sites = judged.select("text", "found.verdict").where("text != ''").distinct()
    sites = written(sites.withColumn("site", F.xxhash64("text")), "url_filter")
    ratios = written(character_ratios(sites, order), "url_filter")
    scores = (
        sites.select("site", F.explode(_grams(F.col("text"), order)).alias("gram"))
        .join(ratios, "gram")
        .groupBy("site")
        .agg(F.avg("ratio").alias("score"))
    )
    scores = written(scores, "url_filter")
    cut = _cut_off(sites.where("verdict is not null").join(scores, "site"))
    ruled = judged.withColumn("site", F.xxhash64("text")).join(scores, "site", "left")
    learned = F.when(F.col("score") < F.lit(cut), "block").otherwise("allow")
    verdict = F.coalesce("found.verdict", learned)
    return ruled.select("page_id", "host", "path", "found.rule", verdict.alias("verdict"), "score")


def _cut_off(scored: DataFrame) -> float | None:
    """The score as many standard deviations above the rejected average as below the accepted one."""
    rows = scored.groupBy("verdict").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()
    by = {r["verdict"]: r for r in rows}
    if len(by) < 2:
        return None
    a, r = by["allow"], by["block"]
    total = a["spread"] + r["spread"]
    share = r["spread"] / total if total else 0.5
    return r["mean"] + share * (a["mean"] - r["mean"])


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return judge_urls(spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url"))
