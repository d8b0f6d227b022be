"""Text columns: delimiter splits with list-split semantics, tokens, URL parts, string hash."""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F



def split_fields(col: Column, delimiter: str) -> Column:
    """Split on one literal character, dropping trailing empty fields only.

    Leading and inner empty fields (from leading or doubled delimiters) are
    kept; a text made only of delimiters gives no field, and '' gives one
    empty field. Null stays null.
    """
    if len(delimiter) != 1:
        raise ValueError("delimiter must be a single character")
    pat = re.escape(delimiter)
    stripped = F.rtrim(col, F.lit(delimiter))
    return (
        F.when(col.isNull(), F.lit(None).cast("array<string>"))
        .when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pat, -1))
    )


def tokens(col: Column) -> Column:
    """Space-separated tokens (U+0020 only; tabs and newlines stay inside tokens)."""
    return split_fields(col, " ")


def trim_blanks(col: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.btrim(col, F.lit(" \t"))


def before_first(col: Column, sep: str) -> Column:
    """Text before the first `sep`, or the whole text when absent."""
    return F.substring_index(col, sep, 1)


def after_first(col: Column, sep: str) -> Column:
    """Text after the first `sep`; null when `sep` does not occur."""
    pos = F.instr(col, sep)
    return F.when(pos > 0, col.substr(pos + len(sep), F.lit(2**31 - 1)))


# Java's String.hashCode: h = 31 * h + u over UTF-16 code units, wrapped to a
# signed 32-bit integer. As a SQL body over one STRING argument named s.
STRING_HASH_SQL = (
    "CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN 0 ELSE CAST(("
    " aggregate(sequence(0, length(hex(encode(s, 'UTF-16BE'))) DIV 4 - 1), 0L,"
    "   (h, i) -> pmod(h * 31 + CAST(conv(substr(hex(encode(s, 'UTF-16BE')), i * 4 + 1, 4), 16, 10) AS BIGINT),"
    "                  4294967296L),"
    "   h -> IF(h >= 2147483648L, h - 4294967296L, h))"
    ") AS INT) END"
)


def string_hash(col: Column) -> Column:
    """Java string hash of a string column, as INT (null for null)."""
    hx = F.hex(F.encode(col, "UTF-16BE"))
    n_units = (F.length(hx) / 4).cast("int")
    units = F.transform(
        F.sequence(F.lit(0), n_units - 1),
        lambda i: F.conv(hx.substr(i * 4 + 1, F.lit(4)), 16, 10).cast("bigint"),
    )
    folded = F.aggregate(
        units, F.lit(0).cast("bigint"), lambda h, u: F.pmod(h * 31 + u, F.lit(4294967296))
    )
    signed = F.when(folded >= 2147483648, folded - 4294967296).otherwise(folded)
    return F.when(col.isNull(), None).when(col == "", 0).otherwise(signed).cast("int")


def register_string_hash(spark: SparkSession, name: str = "string_hash") -> None:
    """Register `name(s STRING) RETURNS INT` as a SQL function (inlined, JVM side)."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN {STRING_HASH_SQL}"
    )
