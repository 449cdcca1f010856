"""Hard negatives against a full ranking, and the order of the curve behind their blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from claimlens.llm.hard_negatives import hard_negatives, hilbert_order, window


def full_ranking(rows: list[tuple[int, int, list[float]]]) -> list[tuple]:
    scaled = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows]
    result = []
    for a, anchor in enumerate(scaled):
        if anchor[0] % 5:
            continue
        others = sorted((-sum(x * y for x, y in zip(anchor[2], row[2])), row[0], row[1])
                        for b, row in enumerate(scaled) if b != a and len(row[2]) == len(anchor[2]))
        for best, positive, _ in [o for o in others if o[2] == anchor[1]][:5]:
            fitting = [o for o in others if o[2] != anchor[1] and -50 * best <= -100 * o[0] <= -95 * best][:3]
            result += [(anchor[0], positive, n + 1, o[1], -best, -o[0]) for n, o in enumerate(fitting)]
    return sorted(result)


def test_same_as_full_ranking(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(8, 6))
    rows = [(i, int(random.integers(0, 4)), (centres[i % 8] + 0.2 * random.normal(size=6)).tolist()) for i in range(300)]
    rows += [(300 + i, i % 2, centres[0].tolist()) for i in range(40)]
    rows += [(400 + i, i % 3, [3e5 * (i + 1), 7.0, -3.0, 4e5, 1.0, 0.5]) for i in range(6)]
    rows += [(500 + i, i % 2, [1.0 + i, 2.0]) for i in range(10)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, row string")
    want = full_ranking(rows)
    assert len(want) > 300
    for block_rows in (16, 1000):
        got = hard_negatives(table, F.col("vec_id") % 5 == 0, block_rows=block_rows)
        assert sorted(map(tuple, got.collect())) == want


def test_rows_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.1]), (2, 2, [0.8, 0.0])]
    bad = [(None, 1, [9.0, 0.0]), (10, None, [9.0, 0.0]), (15, 1, None), (20, 1, [nan, 1.0]), (25, 1, [inf, 1.0]),
           (30, 1, [None, 1.0]), (35, 1, []), (40, 2, [1e300, 0.0])]
    table = spark.createDataFrame(good + bad, "vec_id long, label int, embedding array<double>")
    got = hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert list(map(tuple, got)) == [(0, 1, 1, 2, 65536, 52224)]
    assert hard_negatives(table.limit(0), F.lit(True)).collect() == []


def test_curve_visits_neighbours_and_windows_are_exact():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    place = hilbert_order(grid, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(place)], axis=0)).sum(1) == 1).all()
    scores = np.array([-301, -1, 0, 1, 99, 100, 101, 2 ** 61 + 7])
    below, above = window(scores, 50, 95)
    assert below.tolist() == [-(-50 * int(s) // 100) for s in scores] and above.tolist() == [95 * int(s) // 100 for s in scores]
