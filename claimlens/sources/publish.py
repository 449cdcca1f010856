"""Publishing tables under the shared folder.

A published table is an external catalog table over a versioned folder:
each publication writes a new folder and re-points the table at it, so a
re-run replaces the table as readers see it while files written by earlier
runs are never deleted or rewritten in place.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from claimlens.session import output_path

DATABASE = "claimlens"


def new_version() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def _ensure_database(spark: SparkSession) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")


def table_name(name: str) -> str:
    return f"{DATABASE}.{name}"


def create_table(spark: SparkSession, name: str, schema_ddl: str) -> str:
    """Create the named table with the given columns if it does not exist yet.

    An absent table is created over an empty versioned folder.  Returns the
    qualified name.
    """
    _ensure_database(spark)
    qualified = table_name(name)
    if not spark.catalog.tableExists(qualified):
        path = output_path(spark, "tables", name, new_version())
        spark.sql(f"CREATE TABLE {qualified} ({schema_ddl}) USING parquet LOCATION '{path}'")
    return qualified


def publish(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as the new version of table ``name`` and return the table."""
    spark = df.sparkSession
    _ensure_database(spark)
    path = output_path(spark, "tables", name, new_version())
    df.write.format(fmt).save(path)
    qualified = table_name(name)
    if spark.catalog.tableExists(qualified) and spark.table(qualified).schema == df.schema:
        # Re-pointing keeps the table readable throughout.
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        spark.catalog.refreshTable(qualified)
        return spark.table(qualified)
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} USING {fmt} LOCATION '{path}'")
    return spark.table(qualified)


def new_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh versioned folder for a one-off export."""
    return output_path(spark, *parts, new_version())


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    It then survives lost executors and is computed once, however often it is used.
    """
    path = new_folder(df.sparkSession, "intermediate", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A stable folder for state that must survive restarts (checkpoints, logs)."""
    return output_path(spark, *parts)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on the file system Spark reads from."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` completed (its _SUCCESS marker exists)."""
    return exists(spark, os.path.join(folder, "_SUCCESS"))


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hpath)
    return [] if found is None else [str(s.getPath().toString()) for s in found]


def latest_committed(spark: SparkSession, root: str) -> str | None:
    """The last folder under ``root``, by name, whose write completed."""
    markers = sorted(_glob(spark, os.path.join(root, "*", "_SUCCESS")))
    return markers[-1].rsplit("/", 1)[0] if markers else None


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """The values of ``column`` by which the table in ``folder`` is partitioned."""
    return [path.rsplit("=", 1)[1] for path in _glob(spark, os.path.join(folder, f"{column}=*"))]


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch under ``root`` exactly once.

    A batch id whose earlier attempt committed is skipped, so a replayed
    batch after a restart adds nothing; an attempt that failed before its
    commit leaves a folder without a _SUCCESS marker, which readers ignore.
    """
    spark = df.sparkSession
    if _glob(spark, os.path.join(root, f"batch_{batch_id:012d}", "*", "_SUCCESS")):
        return
    df.write.parquet(os.path.join(root, f"batch_{batch_id:012d}", new_version()))


def committed_batches(spark: SparkSession, root: str) -> int:
    """How many batch ids under ``root`` have a committed attempt."""
    return len({marker.split("/")[-3] for marker in _glob(spark, os.path.join(root, "batch_*", "*", "_SUCCESS"))})


def read_batches(spark: SparkSession, root: str, schema_ddl: str) -> DataFrame:
    """All committed micro-batches under ``root`` (one attempt per batch id)."""
    chosen: dict[str, str] = {}
    for marker in sorted(_glob(spark, os.path.join(root, "batch_*", "*", "_SUCCESS"))):
        attempt = marker.rsplit("/", 1)[0]
        batch = attempt.rsplit("/", 1)[0]
        chosen.setdefault(batch, attempt)
    if not chosen:
        return spark.createDataFrame([], schema_ddl)
    return spark.read.schema(schema_ddl).parquet(*sorted(chosen.values()))
