"""Updates of a keyed table touch only their own buckets, and a repeated batch changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimlens.sources.keyed_table import KeyedTable


def test_upserts_restarts_and_untouched_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k", "k long, v string, at int", buckets=8)
    assert table.read().collect() == []

    def put(rows, number):
        table.upsert(spark.createDataFrame(rows, "k long, v string, at int"), number, lambda row: F.max_by(row, "at"))

    put([(i, "first", 1) for i in range(100)] + [(None, "no key", 1)], 0)
    before = table._manifest()["folders"]
    put([(7, "later", 3), (7, "between", 2)], 1)
    put([(7, "repeated", 9)], 1)
    put([(7, "older", 0)], 2)
    put([], 3)
    after = table._manifest()["folders"]
    assert sum(before[b] != after[b] for b in before) == 1 and before.keys() == after.keys()
    # A table opened with another number of buckets keeps the one it was written with.
    rows = KeyedTable(spark, str(tmp_path), "k", "k long, v string, at int", buckets=3).read().collect()
    assert len(rows) == 101 and {r.v for r in rows if r.k == 7} == {"later"}


def test_first_batch_is_read_once(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k", "k long, v string, at int", buckets=4)
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def put(rows, number):
        batch = spark.createDataFrame(rows, "k long, v string, at int").mapInArrow(count, "k long, v string, at int")
        persisted = []
        batch.persist = lambda: persisted.append(batch) or type(batch).persist(batch)
        table.upsert(batch, number, lambda row: F.max_by(row, "at"))
        return len(persisted)

    # An empty batch leaves the table unwritten, and the next is still its first.
    assert put([], 0) == 0 and table.read().collect() == []
    assert put([(1, "old", 1), (1, "new", 2), (1, "new", 2), (None, None, 1), (2, None, None), (3, "", 5)], 1) == 0
    assert read.value == 6
    # Rows without a time to choose by leave a row of NULLs.
    rows = {tuple(r) for r in table.read().collect()}
    assert {(1, "new", 2), (None, None, 1), (3, "", 5)} <= rows and len(rows) == 4
    assert put([(3, "later", 6)], 2) == 1
    assert {r.v for r in table.read().where("k = 3").collect()} == {"later"}
