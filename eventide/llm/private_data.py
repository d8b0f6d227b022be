"""Personal data in texts, and the words around it that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form. A word in the same text can reveal such an entity even after the
entity is gone: the corpus tells how strongly. With P(entity) the share of all
texts that hold the entity and P(entity | word) its share among the texts that
hold a word, the word discloses

    log(P(entity | word) / P(entity)) / -log P(entity)

of the information that the entity holds: 1 if the word never occurs without
the entity, 0 if it says nothing. Words over a threshold are marked in every
text, so that `redact` generalises them. All of it is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.quality_rules import let
from eventide.llm.tables import written
from eventide.sources.tables import read_table

# A match starts where a run of its first characters does, or where the match
# before it ended. Saying so, and never giving back characters (++), keeps the
# search linear in texts with very long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
KINDS = ("email", "ip", "card", "phone")
#: Shorter words disclose nothing.
WORD_LETTERS = 3
SPAN = "struct<kind: int, start: int, end: int, content: string>"


def places(text: Column, pattern: str | Column, kind: int) -> Column:
    """Spans of all matches: what lies between two matches and their own lengths give their places."""

    def add(state: Column, found: Column) -> Column:
        start = state["end"] + F.length(F.get(state["between"], F.size(state["spans"])))
        end = start + F.length(found)
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), found.alias("content"))
        spans = F.concat(state["spans"], F.array(span))
        return F.struct(end.alias("end"), state["between"].alias("between"), spans.alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("end"), F.split(text, pattern, -1).alias("between"), none.alias("spans"))
    return F.aggregate(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), start, add, lambda s: s["spans"])


def _passes_luhn(digits: Column) -> Column:
    """Whether a number's check digit is right: every second digit from the end counts twice, less 9 above 9."""
    digit = lambda i: F.substring(digits, -i, F.lit(1)).cast("int")
    value = lambda i: F.when(i % 2 == 1, digit(i)).otherwise(digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda a, i: a + value(i)) % 10 == 0


def personal_data(text: Column) -> Column:
    """Array of spans (kind, start, end, content) of personal data, by kind and place; end is exclusive."""
    none = F.array().cast(f"array<{SPAN}>")
    digits = lambda s: F.regexp_replace(s["content"], "[^0-9]", "")
    card = lambda s: let(digits(s), lambda d: F.length(d).between(16, 19) & F.when(
        F.length(d).between(16, 19), _passes_luhn(d)).otherwise(False))
    has_digit = text.rlike("[0-9]")
    return F.concat(
        F.when(text.contains("@"), places(text, EMAIL, 0)).otherwise(none),
        F.when(
            has_digit, F.filter(places(text, IP, 1), lambda s: s["content"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        ).otherwise(none),
        F.when(has_digit, F.filter(places(text, CARD, 2), card)).otherwise(none),
        F.when(
            text.contains("+"), F.filter(places(text, PHONE, 3), lambda s: F.length(digits(s)).between(8, 15))
        ).otherwise(none),
    )


def _words(text: Column) -> Column:
    """The different words of a text as they are written, without those in e-mail addresses."""
    plain = F.when(text.contains("@"), F.regexp_replace(text, EMAIL, " ")).otherwise(text)
    return F.filter(F.array_distinct(F.split(plain, r"\P{L}+")), lambda w: F.length(w) >= WORD_LETTERS)


def different_texts(texts: DataFrame) -> DataFrame:
    """Each different text of `texts` (key, text) once; only those that have copies are shuffled."""
    copied = written(texts.groupBy("key").count().where("count > 1").select("key"), "private_data")
    once = texts.join(copied, "key", "left_anti")
    return once.unionByName(texts.join(copied, "key", "left_semi").dropDuplicates(["key"]))


def _spoken(texts: DataFrame) -> DataFrame:
    """(key, word): the words of each text in lower case, each once."""
    lowered = F.array_distinct(F.transform(_words(F.col("text")), F.lower))
    return texts.select("key", F.explode(lowered).alias("word"))


def disclosing_words(
    texts: DataFrame, mentions: DataFrame, threshold: float, min_texts: int, common_share: float = 1e-3
) -> DataFrame:
    """(word) for words that disclose at least `threshold` of some entity's information.

    `texts` has (key, text) with different texts, `mentions` (key, entity). Only words
    that share at least `min_texts` texts with the entity count, so that copies of one
    text prove nothing.

    A word in so many texts that it could not disclose an entity, even if it stood
    beside each mention, is not counted beside it. This is looked up for words in at
    least `common_share` of all texts. There are at most 1 / `common_share` times as many
    of them as different words in an average text, and they are most of what a text has.
    """
    n_texts = texts.count()
    entities = mentions.distinct().groupBy("entity").agg(F.count("*").alias("mentions")).where(F.col("mentions") >= min_texts)
    chance = F.least(F.col("mentions") / F.lit(float(max(1, n_texts))), F.lit(0.5))
    entities = entities.withColumn("most", F.col("mentions") / F.pow(chance, F.lit(1 - threshold)) * (1 + 1e-9))
    entities = written(entities, "private_data")
    mentions = written(mentions.distinct().join(entities.select("entity", "most"), "entity"), "private_data")
    totals = written(_spoken(texts).groupBy("word").count().where(F.col("count") >= min_texts), "private_data")
    common = written(totals.where(F.col("count") >= common_share * n_texts), "private_data")

    beside = _spoken(texts.join(mentions.select("key").distinct(), "key", "left_semi")).join(common, "word", "left")
    possible = F.col("count").isNull() | (F.col("count") <= F.col("most"))
    pairs = beside.join(mentions, "key").where(possible).groupBy("entity", "word").agg(F.count("*").alias("together"))
    pairs = pairs.where(F.col("together") >= min_texts).join(entities, "entity").join(totals, "word")
    disclosed = F.log(F.col("together") / F.col("count") / chance) / -F.log(chance)
    return pairs.where(disclosed >= threshold).select("word").distinct()


def _marked(texts: DataFrame, words: DataFrame) -> DataFrame:
    """(key, more): the places of `words` in each of the different `texts` (key, text) that has some."""
    spoken = texts.select("key", F.explode(_words(F.col("text"))).alias("form")).withColumn("word", F.lower("form"))
    forms = spoken.join(words, "word", "left_semi").groupBy("key").agg(F.array_join(F.collect_set("form"), "|").alias("forms"))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), "forms", F.lit(r")(?!\p{L})"))
    found = texts.join(written(forms, "private_data"), "key")
    lowered = lambda s: s.withField("content", F.lower(s["content"]))
    return found.select("key", F.transform(places(F.col("text"), pattern, len(KINDS)), lowered).alias("more"))


def find_private_data(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.95, min_contexts: int = 3
) -> DataFrame:
    """(doc_id, spans) for every row of `docs`: personal data by kind and place, then the words that disclose it.

    Null and empty texts have no spans; repeated rows stay repeated. Kind 4
    marks disclosing words wherever they occur, also in texts without the
    entity. A word needs `min_contexts` different texts in common with it.
    """
    text = F.coalesce(text_column, F.lit(""))
    texts = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("key"))
    base = written(texts.select("doc_id", "key", personal_data(F.col("text")).alias("spans")), "private_data")
    entity = F.transform("spans", lambda s: F.xxhash64(s["kind"], F.lower(s["content"])))
    mentions = base.select("key", F.explode(entity).alias("entity"))
    texts = different_texts(texts.select("key", "text"))
    words = written(disclosing_words(texts, mentions, threshold, min_contexts), "private_data")
    apart = lambda w: ~F.exists("spans", lambda s: (s["start"] < w["end"]) & (s["end"] > w["start"]))
    more = F.concat("spans", F.filter("more", apart))
    return base.join(_marked(texts, words), "key", "left").select(
        "doc_id", F.when(F.col("more").isNull(), F.col("spans")).otherwise(more).alias("spans")
    )


def redact(text: Column, spans: Column) -> Column:
    """`text` with each span replaced by its kind in brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"[{k}]") for k in (*KINDS, "term")])
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def add(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["end"] + 1, s["start"] - state["end"])
        apart = F.concat(state["done"], gap, F.get(names, s["kind"]))
        done = F.when(s["start"] >= state["end"], apart).otherwise(state["done"])
        return F.struct(F.greatest(state["end"], s["end"]).alias("end"), done.alias("done"))

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("done"))
    rest = lambda s: F.concat(s["done"], F.substring(text, s["end"] + 1, F.length(text)))
    return F.aggregate(ordered, start, add, rest)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in (*KINDS, "term")])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and places of personal data in every document, with the words that disclose it."""
    found = find_private_data(read_table(spark, data_dir, "documents"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < len(KINDS))
    return found.select(
        "doc_id",
        *[number(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
