"""Session helpers and shared-storage locations.

Jobs that write tables, models or checkpoints put them under the shared folder
named by ``spark.checkpoint.dir``.  On a cluster that setting must point at
storage every executor can reach; only a local-mode session without the
setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Wide one-pass aggregates (a correlation matrix keeps six moments per
    # pair) stay in whole-stage codegen up to this many fields.
    "spark.sql.codegen.maxFields": "1000",
}


def build_session(master: str = "local[*]", app_name: str = "claimlens",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    ``shuffle_partitions`` should be sized so one partition fits an executor's
    memory at the target data size; AQE coalesces small ones at run time.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Root of the shared folder for checkpoints, tables and models.

    Read from ``spark.checkpoint.dir``.  When it is unset and the session is
    local, a fresh temporary folder is created and registered; on a cluster an
    unset setting is an error, since a machine-local folder would be lost with
    its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        existing = spark.sparkContext.getCheckpointDir()
        if existing:
            return existing.rstrip("/")
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="claimlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for tables and models a job writes."""
    return os.path.join(shared_dir(spark), "claimlens", *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    shared_dir(spark)
