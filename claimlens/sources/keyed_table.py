"""A table with one row per key that is updated batch by batch.

Rows lie in hash buckets of their key.  A batch writes new files for the buckets
that it touches and then commits a manifest that names the current folder of
every bucket; the others stay as they are.  Readers see one manifest, so they
read each key once, however many batches there were.  Earlier files are kept.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlens.sources.publish import latest_committed, new_version, partition_values

BUCKETS = 16


class KeyedTable:
    """The table under ``root``; ``buckets`` counts when the table is first written.

    Size buckets so that one fits a task: a batch rewrites a whole bucket for a
    single key.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, schema_ddl: str, buckets: int = BUCKETS):
        self.spark, self.root, self.key, self.schema_ddl, self.buckets = spark, root, key, schema_ddl, buckets
        self.columns = StructType.fromDDL(schema_ddl).names

    def _manifest(self) -> dict:
        path = latest_committed(self.spark, os.path.join(self.root, "manifests"))
        if path is None:
            return {"batch": -1, "buckets": self.buckets, "folders": {}}
        return json.loads(self.spark.read.text(path).first()[0])

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema_ddl)
        return self.spark.read.schema(self.schema_ddl).parquet(*sorted(folders))

    def read(self) -> DataFrame:
        """The current row of every key."""
        return self._rows(list(self._manifest()["folders"].values()))

    def upsert(self, batch: DataFrame, batch_id: int, choose: Callable[[Column], Column]) -> None:
        """Merge a batch; ``choose`` aggregates a key's rows, as structs, to the one that stays.

        Batches come in the order of their numbers.  One that is already in the
        table changes nothing, so a restart may repeat the last.
        """
        manifest = self._manifest()
        if batch_id <= manifest["batch"]:
            return
        bucket = F.pmod(F.xxhash64(self.key), F.lit(manifest["buckets"])).cast("int")
        folder = os.path.join(self.root, "files", new_version())
        if manifest["folders"]:
            touched = self._merge(batch, bucket, choose, manifest["folders"], folder)
        else:
            # Nothing to merge with, so the batch is read once and the buckets are known from what was written.
            self._write(batch, bucket, choose, folder)
            touched = partition_values(self.spark, folder, "bucket")
        if not touched:
            return
        manifest["folders"].update({b: os.path.join(folder, f"bucket={b}") for b in touched})
        manifest["batch"] = batch_id
        self.spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1).write.text(
            os.path.join(self.root, "manifests", f"{batch_id:012d}-{new_version()}"))

    def _merge(self, batch: DataFrame, bucket: Column, choose: Callable[[Column], Column],
               folders: dict[str, str], folder: str) -> list[str]:
        """Write the buckets that a batch touches, their present rows included; return their names."""
        new = batch.persist()
        try:
            touched = [str(r[0]) for r in new.select(bucket).distinct().collect()]
            if touched:
                old = self._rows([folders[b] for b in touched if b in folders])
                self._write(old.unionByName(new.select(old.columns)), bucket, choose, folder)
        finally:
            new.unpersist()
        return touched

    def _write(self, rows: DataFrame, bucket: Column, choose: Callable[[Column], Column], folder: str) -> None:
        """Write the row of every key that ``choose`` keeps, by bucket."""
        row = F.struct(*[F.col(c) for c in self.columns])
        kept = rows.groupBy(self.key).agg(choose(row).alias("row")).select("row.*").withColumn("bucket", bucket)
        kept.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
