"""Statistics jobs against SQL, and hand-worked test statistics."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.jobs import statistics as jobs
from claimlens.operators import profile, stats
from claimlens.operators.distribution import qcut_index, quantile_edges
from claimlens.sources.tables import policy_records
from tests.conftest import assert_matches_sql

CASES = [
    ("claims_gender_correlation", jobs.CLAIMS_GENDER_CORRELATION_SQL),
    ("correlate_with_premium", jobs.CORRELATE_WITH_PREMIUM_SQL),
    ("correlation_matrix", jobs.CORRELATION_MATRIX_SQL),
    ("correlations_by_target", jobs.CORRELATIONS_BY_TARGET_SQL),
    ("premium_quintile_bins", jobs.PREMIUM_QUINTILE_BINS_SQL),
    ("premium_box_by_gender", jobs.PREMIUM_BOX_BY_GENDER_SQL),
    ("premium_histogram", jobs.PREMIUM_HISTOGRAM_SQL),
    ("income_histogram", jobs.INCOME_HISTOGRAM_SQL),
    ("premium_density_curve", jobs.PREMIUM_DENSITY_CURVE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_statistic_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), data_dir, sql)


def _table(spark, counts):
    rows = []
    for (a, b), k in counts.items():
        rows += [(a, b)] * k
    return spark.createDataFrame(rows, "a string, b string")


def test_chi_square_with_continuity_correction(spark):
    df = _table(spark, {("x", "p"): 10, ("x", "q"): 20, ("y", "p"): 20, ("y", "q"): 10})
    r = stats.chi_square_screen(df, ["a"], "b").first()
    assert round(r.chi2, 6) == 5.4 and r.dof == 1 and r.n == 60
    assert round(r.p_value, 6) == 0.020137


def test_chi_square_with_empty_cells(spark):
    counts = {("x", "p"): 7, ("x", "q"): 3, ("y", "p"): 5, ("z", "q"): 9, ("z", "r"): 4}
    df = _table(spark, counts)
    r = stats.chi_square_screen(df, ["a"], "b").first()
    rows, cols = ["x", "y", "z"], ["p", "q", "r"]
    n = sum(counts.values())
    rt = {a: sum(v for (x, _), v in counts.items() if x == a) for a in rows}
    ct = {b: sum(v for (_, y), v in counts.items() if y == b) for b in cols}
    want = sum((counts.get((a, b), 0) - rt[a] * ct[b] / n) ** 2 / (rt[a] * ct[b] / n)
               for a in rows for b in cols)
    assert round(r.chi2, 9) == round(want, 9) and r.dof == 4
    # 2 x 2 with one empty cell uses the corrected form over all four cells.
    counts = {("x", "p"): 6, ("x", "q"): 2, ("y", "q"): 5}
    r = stats.chi_square_screen(_table(spark, counts), ["a"], "b").first()
    n = 13
    rt, ct = {"x": 8, "y": 5}, {"p": 6, "q": 7}
    want = sum(max(abs(counts.get((a, b), 0) - rt[a] * ct[b] / n) - 0.5, 0) ** 2 / (rt[a] * ct[b] / n)
               for a in rt for b in ct)
    assert round(r.chi2, 9) == round(want, 9)


def test_single_level_gives_zero_dof(spark):
    df = _table(spark, {("x", "p"): 3, ("x", "q"): 4})
    r = stats.chi_square_screen(df, ["a"], "b").first()
    assert (r.chi2, r.p_value, r.dof) == (0.0, 1.0, 0)


def test_screens_have_one_row_per_feature(spark, small_dir):
    screen = jobs.chi_square_feedback_screen(spark, small_dir)
    assert screen.count() == 9
    assert screen.where("p_value < 0 OR p_value > 1").count() == 0
    binned = jobs.chi_square_premium_bins(spark, small_dir)
    assert binned.count() == 10
    cells = jobs.chi_square_smoking_feedback(spark, small_dir)
    policies = policy_records(spark, small_dir).where(
        "smoking_status IS NOT NULL AND customer_feedback IS NOT NULL")
    assert cells.agg(F.sum("observed")).first()[0] == policies.count()
    assert round(cells.agg(F.sum("expected")).first()[0], 6) == policies.count()


def test_qcut_merges_repeated_edges(spark):
    df = spark.createDataFrame([(x,) for x in [1.0, 1.0, 1.0, 1.0, 2.0, 3.0]], "v double")
    edges = quantile_edges(df, "v", 5)
    assert edges == [1.0, 2.0, 3.0]
    assert [r[0] for r in df.select(qcut_index(F.col("v"), edges)).collect()] == [0, 0, 0, 0, 0, 1]


def test_pearson_pairwise_complete(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (None, 100.0)], "a double, b double")
    r = stats.correlate_with(df, "a", ["b"], ["b"]).first()
    assert round(r.r, 9) == 1.0 and r.n_pairs == 3


def test_pearson_constant_side_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (4.0, None)], "a double, b double")
    r = stats.correlate_with(df, "a", ["b"], ["b"]).first()
    assert r.r is None and r.n_pairs == 3
    one = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    assert stats.correlate_with(one, "a", ["b"], ["b"]).first().r is None


def test_levels_that_differ_in_case_and_columns_without_values(spark):
    rows = [("x", "Good", None), ("x", "good", None), ("y", "Good", None), ("y", None, None)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = {(r.a, r.b): r.row_count for r in profile.crosstab(df, "a", "b").collect()}
    assert got == {("x", "Good"): 1, ("x", "good"): 1, ("y", "Good"): 1, ("y", "good"): 0}
    screen = {r.feature: (r.chi2, r.p_value, r.dof, r.n) for r in stats.chi_square_screen(df, ["a", "c"], "b").collect()}
    assert screen["c"] == (0.0, 1.0, 0, 0) and screen["a"][2:] == (1, 3)


def test_correlation_matrix_over_parts_gaps_and_constants(spark):
    rng = np.random.default_rng(6)
    values = rng.normal(size=(900, 3)) * [1, 1e-3, 50] + [1e6, 0, 3]
    values[:, 2] += values[:, 0]
    table = [[None if rng.random() < 0.3 else float(x) for x in row] + [0.1, None if i % 9 else float("nan")]
             for i, row in enumerate(values)]
    names = ["a", "b", "c", "constant", "wild"]
    df = spark.createDataFrame(table, ", ".join(f"{n} double" for n in names)).repartition(7)
    got = {(r.col_a, r.col_b): r.r for r in stats.correlation_matrix(df, names).collect()}
    for i in range(3):
        for j in range(3):
            x, y = np.array([(r[i], r[j]) for r in table if r[i] is not None and r[j] is not None]).T
            assert abs(got[names[i], names[j]] - np.corrcoef(x, y)[0, 1]) < 1e-9
        assert got[names[i], "constant"] is None and math.isnan(got["wild", names[i]])
    assert got["constant", "constant"] is None and len(got) == 25
    assert {r.r for r in stats.correlation_matrix(df.limit(0), names).collect()} == {None}
