"""Tables resolved by name through the session catalog (a metastore when configured)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import prepare


def list_databases(spark: SparkSession) -> list[str]:
    return [db.name for db in spark.catalog.listDatabases()]


def read_catalog_table(spark: SparkSession, database: str, table: str, streaming: bool = False) -> DataFrame:
    """Batch or streaming read of `database.table` by name."""
    prepare(spark)
    name = f"{database}.{table}"
    return spark.readStream.table(name) if streaming else spark.table(name)
