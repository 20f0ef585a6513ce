"""Spark session settings and the shared working folder.

Jobs that need to materialise intermediate results (surrogate-key ranking,
warehouse versions) write them below the folder the cluster names in
``spark.checkpoint.dir``; that folder must live on shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock time, adaptive execution with
# skew-join splitting, and ANSI casts so bad conversions fail loudly.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "starload",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the package's required settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session's configuration.

    Where ``spark.checkpoint.dir`` is unset, the folder given to ``setCheckpointDir`` is
    used; without either, a folder below Spark's warehouse.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/starload/{name}-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself, on whatever storage it lies."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def file_state(spark: SparkSession, path: str) -> tuple:
    """Path, size and time of the last change of a file or folder; another tuple once it changes."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(file):
        return path, None, None
    return path, system.getContentSummary(file).getLength(), system.getFileStatus(file).getModificationTime()
