"""Headerless delimited-text tables with a declared schema, batch or streaming.

Producers often write a blank after each comma ('Mary, ./home, 1000'), also
before a quoted field. The fields are therefore read as text, trimmed of
spaces and tabs, quoted or not (a field empty after trimming is null), and
only then cast to the declared types. A line
whose typed field does not parse, or that the CSV parser cannot split, gets
status 'dirty' and keeps its typed fields null; nothing is inferred from data.
Records are single lines, so large files split across tasks; text holding
line breaks belongs in JSON or Parquet tables instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventide.functions.text import trim_blanks
from eventide.session import prepare

CLEAN, DIRTY = "clean", "dirty"
_CORRUPT = "_corrupt_line"


def read_csv_table(
    spark: SparkSession, path: str, schema: StructType, sep: str = ",", streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Typed rows of the delimited files under `path`, plus a `status` column (clean or dirty)."""
    prepare(spark)
    text_schema = StructType([StructField(f.name, StringType()) for f in schema.fields] + [StructField(_CORRUPT, StringType())])
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.schema(text_schema)
        .option("header", "false")
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
    )
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.csv(path)
    texts = {f.name: F.nullif(trim_blanks(F.col(f.name)), F.lit("")) for f in schema.fields}
    typed = {
        f.name: texts[f.name] if isinstance(f.dataType, StringType) else texts[f.name].try_cast(f.dataType)
        for f in schema.fields
    }
    unreadable = F.col(_CORRUPT).isNotNull()
    for f in schema.fields:
        unreadable = unreadable | (texts[f.name].isNotNull() & typed[f.name].isNull())
    status = F.when(unreadable, F.lit(DIRTY)).otherwise(F.lit(CLEAN))
    return raw.select(*[F.when(~unreadable, typed[f.name]).alias(f.name) for f in schema.fields], status.alias("status"))
