"""Running totals over partitions, and the operators that build on them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from claimlens.jobs import statistics
from claimlens.operators.drift import distribution_distances
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_drift_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(statistics.quote_feature_drift(spark, data_dir), data_dir, statistics.QUOTE_FEATURE_DRIFT_SQL)


def test_drift_by_hand(spark):
    nan = float("nan")
    left = spark.createDataFrame([(1.0, "a"), (2.0, "a"), (3.0, "b"), (4.0, None)], "x double, t string")
    right = spark.createDataFrame([(3.0, "b"), (nan, "c"), (5.0, "c"), (None, "a")], "x double, t string")
    got = {r.feature: tuple(r)[1:] for r in distribution_distances(left, right, {"x": F.col("x")}, ["t"]).collect()}
    assert got["x"] == (0.0, 50.0, 0.5, None)
    assert got["t"][:2] == (25.0, 0.0) and abs(got["t"][2] - 0.5 * (2 / 3 - 1 / 4 + 1 / 3 - 1 / 4 + 1 / 2)) < 1e-12 and got["t"][3] == 2
    none = {r.feature: r.distance for r in distribution_distances(left, right.limit(0), {"x": F.col("x")}, ["t"]).collect()}
    assert none == {"x": None, "t": None}
