"""File outputs: text part files, JSON lines, headerless CSV, and tables partitioned by columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_lines(df: DataFrame, column: str, path: str, max_records_per_file: int = 1_000_000, mode: str = "append") -> None:
    """UTF-8 text part files, one line per row; files roll every `max_records_per_file` lines.

    As a stream, each trigger writes new part files too, so files also roll by time.
    """
    df.select(column).write.mode(mode).option("maxRecordsPerFile", max_records_per_file).text(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON line files with every field present, nulls written as null."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headerless CSV part files; values are written as they are (no trimming), nulls as empty fields.

    Fields holding the separator or quotes are quoted, so any text survives;
    `eventide.sources.csv.read_csv_table` reads the files back with a schema.
    """
    (
        df.write.mode(mode)
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_partitioned(
    df: DataFrame, path: str, columns: Sequence[str], mode: str = "append", fmt: str = "parquet", rebalance: bool = True
) -> None:
    """Write a table partitioned by `columns` (static append or full overwrite).

    With `rebalance`, rows are first rebalanced by the partition columns:
    adaptive execution then sizes output files near its advisory partition
    size, splitting a hot partition value over several files and merging
    small ones, instead of every input task writing a small file into every
    partition folder.
    """
    _balanced(df, columns, rebalance).write.mode(mode).format(fmt).partitionBy(*columns).save(path)


def overwrite_partitions(df: DataFrame, path: str, columns: Sequence[str], fmt: str = "parquet", rebalance: bool = True) -> None:
    """Replace only the partitions present in `df`; all other partitions stay untouched."""
    (
        _balanced(df, columns, rebalance).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .format(fmt).partitionBy(*columns).save(path)
    )


def _balanced(df: DataFrame, columns: Sequence[str], rebalance: bool) -> DataFrame:
    return df.hint("rebalance", *columns) if rebalance and not df.isStreaming else df


def write_console(df: DataFrame, label: str, rows: int = 20, output_mode: str = "append", checkpoint: str | None = None):
    """Print a labeled preview: `show` for a batch frame, the console sink for a stream.

    For a stream the started query is returned; pass `output_mode` 'update'
    or 'complete' for an aggregation (an updating table), and `checkpoint`
    to let it resume.
    """
    if not df.isStreaming:
        print(f"== {label} ==")
        df.show(rows, truncate=False)
        return None
    writer = (
        df.writeStream.format("console").outputMode(output_mode).queryName(label)
        .option("truncate", "false").option("numRows", rows)
    )
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
