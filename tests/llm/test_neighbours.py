"""Graph search against a full comparison."""

from __future__ import annotations

import os

import numpy as np

from claimlens.llm import neighbours
from tests.conftest import data_root


def exact(vectors: dict[int, np.ndarray], query: int, count: int) -> list[tuple[int, float]]:
    products = [(-float(v @ vectors[query]), i) for i, v in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted(products)[:count]]


def test_recall_and_scores(spark):
    table = spark.read.parquet(os.path.join(data_root(), "sf0.1", "embeddings.parquet"))
    vectors = {r.vec_id: np.array(r.embedding, float) for r in table.collect()}
    got = neighbours.nearest(table, table.where("vec_id % 20 = 0")).collect()
    found: dict = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert abs(r.score - vectors[r.vec_id] @ vectors[r.query_id]) < 1e-12
    assert set(found) == {i for i in vectors if i % 20 == 0}
    right = [len(set(ids) & {i for i, _ in exact(vectors, q, 20)}) / 20 for q, ids in found.items()]
    assert all(len(ids) == 20 for ids in found.values()) and np.mean(right) >= 0.95


def test_copies_lengths_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = {i: [1.0, 0.5] for i in range(1, 60)} | {100: [2.0, 0.0], 101: [-1.0, 3.0], 102: [0.5, 0.5]}
    bad = [(200, None), (201, [0.0, 0.0]), (202, [nan, 1.0]), (203, [1.0, inf]), (204, [None, 1.0]), (205, []),
           (206, [1.0, 1.0, 1.0])]
    table = spark.createDataFrame([(i, v, i) for i, v in [*good.items(), *bad]],
                                  "vec_id long, embedding array<double>, rank long")
    got = neighbours.nearest(table, table, 5).orderBy("query_id", "rank").collect()
    vectors = {i: np.array(v) for i, v in good.items()}
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in got] == [
        (q, n + 1, i, s) for q in good for n, (i, s) in enumerate(exact(vectors, q, 5))]
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_only_steps_that_meet_better_points_change_the_beam(monkeypatch):
    points = np.random.default_rng(5).normal(size=(600, 8))
    links, start = neighbours.build_graph(points)
    partition, merged = np.argpartition, []

    def note(values, kth, axis):
        merged.extend((values[:, kth + 1:].min(1) < values[:, :kth + 1].max(1)).tolist())
        return partition(values, kth, axis)

    monkeypatch.setattr(np, "argpartition", note)
    places, near = neighbours.beam_search(points, links, start, points[:50])
    assert merged and all(merged)
    assert np.allclose(near[:, :20], (points[places[:, :20]] * points[:50, None]).sum(2))
