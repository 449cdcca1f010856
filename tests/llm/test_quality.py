"""Quality scores on labels that the fit never sees."""

from __future__ import annotations

import os
from zlib import crc32

import pytest

from claimlens.llm import quality
from tests.conftest import data_root


def test_held_out_ranking(spark):
    docs, labels = (spark.read.parquet(os.path.join(data_root(), "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    got = {r.doc_id: r for r in quality.classify(docs, labels).collect()}
    assert len(got) == docs.count()
    assert all(r.held_out == (crc32(str(i).encode()) % 3 == 1) and r.predicted == (r.score >= 0.5)
               and 0 <= r.score <= 1 for i, r in got.items())
    known = [(got[r.doc_id].score, r.quality) for r in labels.collect() if r.doc_id in got and got[r.doc_id].held_out]
    good, poor = [s for s, q in known if q == 1], [s for s, q in known if q == 0]
    wins = sum((g > p) + 0.5 * (g == p) for g in good for p in poor)
    assert wins / (len(good) * len(poor)) > 0.85


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 1), (2, 0), (3, 1), (4, 0), (None, 1), (5, None)]])
def test_odd_rows_and_few_labels(spark, labels):
    rows = [(1, "Some words, and more."), (2, ""), (3, None), (4, " \n"), (5, "word " * 200_000), (None, "x"), (1, "x")]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, score double")
    got = quality.classify(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert quality.classify(docs.limit(0), spark.createDataFrame(labels, "doc_id long, quality int")).count() == 0
