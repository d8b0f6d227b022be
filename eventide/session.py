"""Session settings and the shared working folder.

`prepare` applies the settings every job here relies on: UTC as the session
time zone (event times are epoch based and formatted in UTC), adaptive query
execution with skew-join splitting, and ANSI-safe parsing via `try_` functions.

`work_path` hands out folders for job outputs and lineage cuts. They live
under the cluster's shared checkpoint folder (`spark.checkpoint.dir`), never in
a machine-local temporary folder on a cluster, so that any executor can read
what another one wrote and a lost executor does not lose them. Only a
local-mode session without that setting gets a scratch folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators assume; returns the session."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (`spark.checkpoint.dir`).

    A local-mode session that names none gets a fresh scratch folder, set as
    its checkpoint folder: all its tasks run on this machine. On a cluster a
    machine-local folder would not be visible to other executors, so there
    the setting is required and its absence raises.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder "
                "(or call sparkContext.setCheckpointDir) before running jobs that write"
            )
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/eventide/{job}/{uuid.uuid4().hex}"
