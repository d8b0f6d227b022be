"""Jobs: each binds operators to the event tables and returns its result DataFrame.

Every job takes (spark, data_dir), where `data_dir` holds the tables as
`<name>.parquet`. Jobs that also write (tables, files, indexes) write under the
session's shared checkpoint folder. Reference SQL for a job, where its result
can be stated in SQL, lives in `plans/sql/<job>.sql` and is used by the tests.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL (DuckDB dialect, tables as views) for job `name`."""
    return resources.files("eventide.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files("eventide.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
