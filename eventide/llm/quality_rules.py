"""Rules that tell prose from junk: repetition limits and distance from a language's usual text.

Besides fixed limits on length and repetition, a document's distribution of
character classes and of the language's commonest words is compared with the
corpus average of its language by Jensen-Shannon distance (0: equal, 1: nothing
in common). Documents too short for a histogram to mean anything are not
compared. All of it is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import written
from eventide.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 5
#: Common words have at most so many letters.
COMMON_LETTERS = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def repeated_words(words: Column, width: int = WINDOW_WORDS) -> Column:
    """Number of words inside windows of `width` words that occur at least twice in the document."""
    last = F.size(words) - width
    windows = F.when(
        last >= 1,
        F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)])),
    )

    def covered(places: Column) -> Column:
        """Words in the windows that start at `places`, each counted once."""
        start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        add = lambda a, x: F.struct(
            (a["total"] + x + width - F.greatest(a["end"], x)).alias("total"), (x + width).alias("end")
        )
        return F.aggregate(places, start, add, lambda a: a["total"])

    def again(ordered: Column) -> Column:
        """Places of the windows whose hash equals a neighbour's in hash order."""
        same = lambda x, i: (x["h"] == F.get(ordered, i - 1)["h"]) | (x["h"] == F.get(ordered, i + 1)["h"])
        return F.sort_array(F.transform(F.filter(ordered, same), lambda x: x["i"]))

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(let(placed, again)))

    return F.coalesce(let(windows, count), F.lit(0)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line of the document."""
    full = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    return let(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def character_classes(text: Column, word_chars: Column, n_symbols: Column) -> Column:
    """Counts of capitals, digits, punctuation, symbols and white space."""
    capitals, digits = F.regexp_count(text, F.lit(r"\p{Lu}")), F.regexp_count(text, F.lit("[0-9]"))
    marks = F.regexp_count(text, F.lit("[.,;:!?()'\"-]"))
    found = [capitals, digits, marks, n_symbols, F.length(text) - word_chars]
    return F.array(*[F.coalesce(x, F.lit(0)).cast("double") for x in found])


def shares(counts: Column, total: Column) -> Column:
    """Counts as parts of `total`, followed by the part that none of them covers."""
    rest = lambda p: F.lit(1.0) - F.aggregate(p, F.lit(0.0), lambda a, x: a + x)
    part = F.transform(counts, lambda x: F.when(total > 0, x / total).otherwise(0.0))
    return let(part, lambda p: F.concat(p, F.array(rest(p))))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, 0 to 1."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def _measured(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text, lang) with words and the counts that need no reference."""
    found = docs.withColumn("words", words_of(F.col("text")))
    found = found.withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
    return found.withColumn("n_symbols", F.coalesce(F.regexp_count("text", F.lit(SYMBOLS)), F.lit(0)).cast("long"))


def language_references(docs: DataFrame, common: int = 16) -> DataFrame:
    """(lang, usual_chars, common_words, usual_words): the average histograms of each language.

    `common_words` are the language's most frequent words of at most `COMMON_LETTERS`
    letters, in alphabetical order; `usual_words` has their shares of all words
    and then that of all other words. Documents without a language share a
    reference of their own.
    """
    found = _measured(docs)
    chars = character_classes(F.col("text"), F.col("word_chars"), F.col("n_symbols"))
    sums = [F.sum(F.get("chars", F.lit(i))).alias(f"c{i}") for i in range(5)]
    totals = (
        found.select("lang", F.size("words").alias("n"), F.length("text").alias("length"), chars.alias("chars"))
        .groupBy("lang")
        .agg(F.sum("n").alias("total"), F.sum("length").alias("length"), *sums)
        .select("lang", "total", shares(F.array("c0", "c1", "c2", "c3", "c4"), F.col("length")).alias("usual_chars"))
    )
    short = found.select("lang", F.explode("words").alias("word")).where(F.length("word") <= COMMON_LETTERS)
    counts = short.groupBy("lang", "word").count().where(F.col("word").rlike(r"^\p{L}+$"))
    top = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    words = (
        counts.withColumn("rank", F.row_number().over(top))
        .where(F.col("rank") <= common)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("word", "count"))).alias("top"))
    )
    known = totals.join(words.withColumnRenamed("lang", "l"), F.col("lang").eqNullSafe(F.col("l")), "left")
    none = F.array()
    return known.select(
        "lang",
        "usual_chars",
        F.coalesce("top.word", none.cast("array<string>")).alias("common_words"),
        shares(F.coalesce("top.count", none.cast("array<bigint>")), F.col("total")).alias("usual_words"),
    )


def _common_word_shares(words: Column, common: Column) -> Column:
    """Shares of the common words, and of all others, among the words of a document."""

    def counts(held: Column, back: Column) -> Column:
        """How often each common word is in `held`, which is sorted: from its first and its last place.

        An absent word has place 0 from either end, which the remainder turns into a count of 0.
        """
        span = F.size(held) + 2
        number = lambda w: (span - F.array_position(held, w) - F.array_position(back, w)) % span
        return F.transform(common, number)

    held = F.sort_array(F.filter(words, lambda w: (F.length(w) <= COMMON_LETTERS) & F.array_contains(common, w)))
    return shares(let(held, lambda x: let(F.reverse(x), lambda back: counts(x, back))), F.size(words))


def apply_quality_rules(
    docs: DataFrame,
    references: DataFrame,
    min_words: int = 10,
    max_repeated: int = 20,
    min_compared: int = 30,
    char_limit: tuple[float, float] = (0.15, 0.8),
    word_limit: tuple[float, float] = (0.15, 1.3),
) -> DataFrame:
    """Counts and verdict for every row of `docs` (doc_id, text, lang).

    A document fails the base rules with fewer than `min_words` words or more
    than `max_repeated` percent of them in repeated five-word windows. It is
    kept if it passes them and, from `min_compared` words on, lies within both
    limits of its language's reference. A limit (a, b) is a + b / sqrt(words),
    as a histogram of few words strays further by chance. Null and empty texts
    have no words and fail; a language without a reference is not compared.
    """
    known = references.withColumnRenamed("lang", "l")
    found = _measured(docs.select("doc_id", "text", "lang"))
    found = found.join(known, F.col("lang").eqNullSafe(F.col("l")), "left")
    chars = shares(character_classes(F.col("text"), F.col("word_chars"), F.col("n_symbols")), F.length("text"))
    compared = F.size("words") >= min_compared
    counted = found.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.when(compared, jensen_shannon(chars, F.col("usual_chars"))).alias("char_distance"),
        F.when(
            compared, jensen_shannon(_common_word_shares(F.col("words"), F.col("common_words")), F.col("usual_words"))
        ).alias("word_distance"),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    limit = lambda ends: ends[0] + ends[1] / F.sqrt("n_words")
    far = (F.col("char_distance") > limit(char_limit)) | (F.col("word_distance") > limit(word_limit))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~F.coalesce(far, F.lit(False))).alias("kept"),
        "char_distance", "word_distance",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, against references from all documents."""
    docs = read_table(spark, data_dir, "documents")
    return apply_quality_rules(docs, written(language_references(docs), "quality_rules"))
