"""Written intermediate results.

A result used more than once, or in a loop, is written to the shared folder
and read back, so that it survives lost executors and cuts the lineage.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimlens.session import output_path


def new_folder(spark, name: str) -> str:
    """A path under the shared folder that no other run uses."""
    return output_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def saved(frame: DataFrame, name: str, rows_per_group: int | None = None) -> DataFrame:
    """Write a frame as a Parquet table of its own and read it back.

    Where rows have megabytes, ``rows_per_group`` bounds how many a reader decodes at once.
    """
    spark = frame.sparkSession
    path = new_folder(spark, name)
    writer = frame.write.option("compression", "zstd")
    if rows_per_group:
        writer = writer.option("parquet.block.row.count.limit", rows_per_group)
    writer.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand Python workers at most ``rows`` rows at a time in the actions run inside.

    By default a batch has thousands of rows, however large they are.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)
