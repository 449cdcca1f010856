"""Poisson replication: rates, counts and repeatability."""

from __future__ import annotations

import math
from collections import Counter

from claimlens.llm import mixing


def test_step_table_inverts_the_distribution():
    for rate in (0.2, 3.0, 400.0):
        first, sums = mixing.poisson_steps(rate)
        for k in range(first, first + len(sums), 7):
            below = math.fsum(math.exp(i * math.log(rate) - rate - math.lgamma(i + 1)) for i in range(k + 1))
            assert abs(sums[k - first] - below) < 1e-9


def test_sources_meet_their_weights(spark):
    rows = [(i, "x" * 99, "big" if i % 3 else "small", 1) for i in range(9_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_id int")
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 3})
    assert mixed.columns == docs.columns
    counts = Counter(r.source for r in mixed.collect())
    assert abs(counts["small"] - 6_750) < 350 and abs(counts["big"] - 2_250) < 250
    copies = Counter(r.doc_id for r in mixed.collect())
    assert copies == Counter(r.doc_id for r in mixing.mix_sources(docs.repartition(13), {"big": 1, "small": 3}).collect())
    zero = sum(1 for i in range(0, 9_000, 3) if i not in copies)
    assert abs(zero - 3_000 * math.exp(-2.25)) < 90


def test_documents_without_an_id_draw_their_own_counts(spark):
    rows = [(None, f"text {i}" if i % 2 else "equal", "a") for i in range(4_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = Counter(r.text for r in mixing.mix_sources(docs, epochs=0.5).collect())
    assert abs(copies["equal"] - 1_000) < 130 and abs(copies.total() - 2_000) < 180
    assert abs(2_000 - (len(copies) - 1) - 2_000 * math.exp(-0.5)) < 90
    assert copies == Counter(r.text for r in mixing.mix_sources(docs.repartition(13), epochs=0.5).collect())


def test_texts_that_share_an_id_draw_apart(spark):
    rows = [(7, f"text {i}", "a", 1, 2) for i in range(1_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, copy_number int")
    copies = Counter(r.text for r in mixing.mix_sources(docs).collect())
    assert abs(copies.total() - 1_000) < 130 and abs(1_000 - len(copies) - 1_000 * math.exp(-1)) < 80


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (1, "", "a"), (None, "x", "a"), (2, "y " * 100_000, "b")],
                                 "doc_id long, text string, source string")
    for weights in (None, {"a": 1}, {"absent": 1}):
        assert mixing.mix_sources(docs, weights).count() >= 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0
