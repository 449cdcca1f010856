"""Stages of the corpus pipeline drop what they should and nothing beside it."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from claimlens.llm import quality
from tests.conftest import data_root

RNG = np.random.default_rng(3)


def words(count: int) -> str:
    return " ".join("".join(chr(97 + c) for c in RNG.integers(0, 26, 6)) for _ in range(count))


def test_all_rejected_documents_go_and_clean_ones_stay(spark):
    folder = os.path.join(data_root(), "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    kept = {r.doc_id for r in corpus_pipeline.drop_low_quality(spark, docs, folder).select("doc_id").collect()}
    assert kept == {r.doc_id for r in quality.classify(docs, labels).where("predicted = 1").collect()}
    unseen = labels.where(quality.held_out(labels["doc_id"])).join(docs, "doc_id").collect()
    right = sum((r.doc_id in kept) == (r.quality == 1) for r in unseen)
    assert right / len(unseen) > 0.98


def test_decisions_touch_single_rows(spark, tmp_path):
    item, copied = words(30), words(80)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    own = [words(80) for _ in range(6)]
    rows = [(None, own[0]), (None, own[1]), (None, f"{own[2]} {item}"), (7, own[3]), (7, own[4]),
            (7, f"{own[5]} {item}"), (None, copied), (None, copied), (9, copied), (8, copied), (8, copied)]
    names = ["other_id", "row_id", "keep", "word", "marks", "doc", "n", "first", "copies", "copy_number", "label"]
    docs = (spark.createDataFrame(rows, "doc_id long, text string").withColumns({n: F.lit(n) for n in names}))
    rows = [(*row, *names) for row in rows]
    left = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, [*rows[:6], rows[-1]]))
    clean = corpus_pipeline.drop_benchmark_leaks(spark, left, str(tmp_path))
    assert sorted(map(str, map(tuple, clean.collect()))) == sorted(
        map(str, [*rows[:2], *rows[3:5], rows[-1]]))
    mixed = corpus_pipeline.mix_to_weights(spark, clean.withColumn("source", F.lit("web")), str(tmp_path))
    assert mixed.columns == [*clean.columns, "source"] and {r.text for r in mixed.collect()} <= {r[1] for r in rows}


def test_all_stages_together(spark, small_dir, tmp_path):
    shards = corpus_pipeline.run(spark, small_dir)
    assert shards.count() > 0
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(os.path.join(small_dir, f"{table}.parquet")).limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
