"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from claimlens.llm.near_vectors import near_duplicate_vectors


def all_pairs(vectors: dict[int, list[float]], least: float) -> dict[int, tuple[int, int]]:
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items()}
    near = {i: {j for j in units if j != i and len(units[i]) == len(units[j]) and units[i] @ units[j] >= least} for i in units}
    label = {i: i for i in units}
    for _ in units:
        label = {i: min([label[i], *(label[j] for j in near[i])]) for i in units}
    return {i: (len(near[i]), label[i]) for i in units}


def test_groups_chains_and_copies_over_many_cells(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 8))
    # A large tight group, looser ones that chain, exact and scaled copies, and vectors of their own.
    vectors = {i: centres[0] + 0.02 * random.normal(size=8) for i in range(100)}
    vectors |= {100 + i: centres[i % 5 + 1] + 0.35 * random.normal(size=8) for i in range(150)}
    vectors |= {300 + i: centres[0] for i in range(30)} | {400 + i: centres[1] * (i + 1) for i in range(5)}
    vectors |= {500 + i: random.normal(size=8) for i in range(60)}
    table = spark.createDataFrame([(i, v.tolist(), "x", 1) for i, v in vectors.items()],
                                  "vec_id long, embedding array<double>, node string, links int")
    want = all_pairs(vectors, 0.9)
    for cell_vectors in (20, 1000):
        got = near_duplicate_vectors(table, cell_vectors=cell_vectors).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
        assert len(got) == len(want) and all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert len({label for _, label in want.values()}) > 10


def test_unusable_vectors_lengths_and_ids(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [1.0, inf]), (6, [None, 1.0]), (7, []),
            (8, [1.0, 0.0, 0.0]), (9, [1e300, 1e299]), (9, [2.0, 0.1]), (None, [1.0, 0.0]), (None, [0.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = near_duplicate_vectors(table).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, 3, 1, True), (9, 3, 1, False), (9, 3, 1, False), (None, 3, 1, False), (None, 0, None, True)]
        + [(i, 0, i, True) for i in range(2, 9)], key=str)
    assert near_duplicate_vectors(table.limit(0)).collect() == []
