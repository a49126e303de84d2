"""Session settings and shared output locations.

Every job works in UTC: epoch milliseconds, event dates and hourly series are
all UTC, so the session time zone is pinned before any date arithmetic.

Jobs that write (sinks, stores, checkpoints) put their files below a run folder
inside the shared folder the cluster names in ``spark.checkpoint.dir``.  A
cluster session must set it; a local session without it gets a fresh
temporary folder, which is only valid because a local session is one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import PySparkAttributeError, PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # INT96 timestamps cannot skip row groups; micros can.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Partitions replaced by an overwrite are the whole dataset (static mode).
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session settings every job relies on and return the session."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the context).
    Only a local-mode session may fall back to a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        context = spark.sparkContext
    except (PySparkNotImplementedError, PySparkAttributeError):
        context = None
    if context is not None:
        root = context.getCheckpointDir()
    if not root:
        if context is None or not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster session must name a shared folder"
            )
        root = tempfile.mkdtemp(prefix="seismolake-")
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job: ``<checkpoint root>/seismolake/<name>-<id>``."""
    return f"{checkpoint_root(spark)}/seismolake/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a table in a run folder and read it from there.

    Later steps don't compute it again, and a lost executor costs only its own work.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
