"""Cleaning steps against SQL, recipe properties and small edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from claimlens.functions.bands import cut_index, threshold_label
from claimlens.jobs import cleaning as jobs
from claimlens.operators import impute
from claimlens.operators.quantiles import fit_together
from claimlens.operators.relational import drop_all_null, drop_any_null, drop_sentinel
from claimlens.plans import cleaning
from claimlens.sources.tables import policy_records
from tests.conftest import assert_frames_match, assert_matches_sql

CASES = [
    ("drop_sparse_rows", jobs.DROP_SPARSE_ROWS_SQL),
    ("drop_incomplete_demographics", jobs.DROP_INCOMPLETE_DEMOGRAPHICS_SQL),
    ("drop_text_nan_occupation", jobs.DROP_TEXT_NAN_OCCUPATION_SQL),
    ("fill_occupation_from_income", jobs.FILL_OCCUPATION_FROM_INCOME_SQL),
    ("fill_income_by_occupation_quantile", jobs.FILL_INCOME_BY_OCCUPATION_QUANTILE_SQL),
    ("fill_dependents_by_age", jobs.FILL_DEPENDENTS_BY_AGE_SQL),
    ("fill_health_score_mean", jobs.FILL_HEALTH_SCORE_MEAN_SQL),
    ("fill_claims_median", jobs.FILL_CLAIMS_MEDIAN_SQL),
    ("fill_credit_score_by_income_bin", jobs.FILL_CREDIT_SCORE_BY_INCOME_BIN_SQL),
    ("fill_missing_duration", jobs.FILL_MISSING_DURATION_SQL),
    ("premium_iqr_outliers", jobs.PREMIUM_IQR_OUTLIERS_SQL),
    ("premium_iqr_trim", jobs.PREMIUM_IQR_TRIM_SQL),
    ("income_band_counts", jobs.INCOME_BAND_COUNTS_SQL),
    ("income_fill_before_after", jobs.INCOME_FILL_BEFORE_AFTER_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_cleaning_step_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), data_dir, sql)


def test_feedback_fill_follows_shares(spark, small_dir):
    raw = policy_records(spark, small_dir)
    filled = jobs.fill_feedback_by_shares(spark, small_dir)
    assert filled.count() == raw.count()
    assert filled.where(F.col("customer_feedback").isNull()).count() == 0
    shares = {r[0]: r[1] for r in raw.where("customer_feedback IS NOT NULL")
              .groupBy("customer_feedback").count().collect()}
    total = sum(shares.values())
    # Present values never change: compare per-level counts before and after.
    after = {r[0]: r[1] for r in filled.groupBy("customer_feedback").count().collect()}
    n_filled = raw.where("customer_feedback IS NULL").count()
    for level, k in shares.items():
        p = k / total
        drawn = after[level] - k
        assert abs(drawn - p * n_filled) <= 4 * math.sqrt(n_filled * p * (1 - p)) + 1


def test_recipe_runs_and_loses_rows(spark, small_dir):
    raw = policy_records(spark, small_dir)
    cleaned = cleaning.clean_policies(raw)
    assert 0 < cleaned.count() < raw.count()
    assert cleaned.where("customer_feedback IS NULL OR insurance_duration IS NULL OR "
                         "occupation IS NULL OR previous_claims IS NULL").count() == 0
    loss = jobs.cleaning_row_loss(spark, small_dir).first()
    assert loss.raw_rows == raw.count() and 0 < loss.row_loss_pct < 100
    trail = jobs.cleaning_null_audit_trail(spark, small_dir)
    assert trail.select("step").distinct().count() == 14


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_recipe_equals_its_steps_fitted_one_by_one(spark, request, which):
    raw = policy_records(spark, request.getfixturevalue(which))
    rows = drop_all_null(raw, ["occupation", "previous_claims", "credit_score", "number_of_dependents"])
    rows = drop_any_null(drop_all_null(rows, ["age", "marital_status"]), ["age", "marital_status", "vehicle_age"])
    rows = drop_all_null(impute.impute_from_thresholds(rows),
                         ["annual_income", "credit_score", "health_score", "customer_feedback"])
    rows = drop_all_null(impute.impute_group_quantile(rows), ["occupation", "annual_income"])
    rows = impute.impute_mean(impute.impute_by_rules(drop_sentinel(rows, "occupation", "nan")), "health_score")
    rows = impute.impute_binned_median(impute.impute_median(cleaning.start_time_category(rows), "previous_claims"))
    rows = drop_all_null(rows, ["customer_feedback", "credit_score"])
    rows = impute.fill_constant(impute.impute_from_distribution(rows, "customer_feedback", 42), "insurance_duration", 5.0)
    # The mean may differ in its last digits, and the feedback drawn from a hash of it.
    want = impute.iqr_trim(rows, "premium_amount", 1.0).drop("customer_feedback")
    assert_frames_match(cleaning.clean_policies(raw).drop("customer_feedback"), want.toPandas())


def test_columns_fitted_together(spark):
    rows = [("a", 1.0, 5), ("a", 2.0, None), ("b", 4.0, 7), (None, 9.0, 8), ("a", 6.0, 1), ("c", None, 1)]
    df = spark.createDataFrame(rows, "g string, x double, y int")
    for limit in (1000, 0):
        got = fit_together(df, {"x": (F.col("x"), F.col("g")), "y": (F.col("y"), F.lit("all"))}, [0.5], limit)
        assert {g: (f.n, f.mean, f.quantiles[0.5]) for g, f in got["x"].items()} == {
            "a": (3, 3.0, 2.0), "b": (1, 4.0, 4.0), None: (1, 9.0, 9.0)}
        assert got["y"]["all"].n == 5 and got["y"]["all"].quantiles[0.5] == 5.0
    assert fit_together(df.limit(0), {"x": (F.col("x"), F.col("g"))}, [0.5]) == {"x": {}}


def test_thresholds_and_bands(spark):
    df = spark.createDataFrame([(None,), (8071.0,), (8072.0,), (44127.0,), (44128.0,)], "x double")
    got = [r[0] for r in df.select(threshold_label(F.col("x"))).collect()]
    assert got == ["Unemployed", "Unemployed", "Self-Employed", "Self-Employed", "Employed"]
    df = spark.createDataFrame([(0.0,), (10000.0,), (10001.0,), (100001.0,), (None,)], "x double")
    assert [r[0] for r in df.select(cut_index(F.col("x"))).collect()] == [None, 0, 1, 4, None]


def test_dependents_rule_and_trim(spark):
    df = spark.createDataFrame([(20, None), (21, None), (30, None), (31, None), (None, None), (40, 1)],
                               "age int, number_of_dependents int")
    got = [r[0] for r in impute.impute_by_rules(df).select("number_of_dependents").collect()]
    assert got == [0, 2, 2, 3, None, 1]
    df = spark.createDataFrame([(x,) for x in [0.0, 2.0, 3.0, 4.0, 6.0, None]], "premium_amount double")
    kept = sorted((r[0] is None, r[0]) for r in impute.iqr_trim(df).collect())
    assert kept == [(False, 2.0), (False, 3.0), (False, 4.0), (True, None)]


def _python_start(text):
    """Brute-force reading of a start-date text, for comparison."""
    import datetime
    import re
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?"
                     r"(Z|[+-]\d{2}:?\d{2})?", text or "")
    if not m:
        return None
    try:
        frac = int((m.group(7) or ".0")[1:].ljust(6, "0"))
        ts = datetime.datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)), int(m.group(4)),
                               int(m.group(5)), int(m.group(6)), frac)
    except ValueError:
        return None
    off = m.group(8)
    if off and off != "Z":
        digits = off[1:].replace(":", "")
        minutes = int(digits[:2]) * 60 + int(digits[2:])
        ts -= datetime.timedelta(minutes=minutes if off[0] == "+" else -minutes)
    return ts.strftime("%H:%M:%S.%f")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_start_time_of_day_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r.source_file, r.line_no): r.start_time for r in jobs.start_time_of_day(spark, data_dir).collect()}
    feed = spark.read.parquet(data_dir + "/policy_feed.parquet").select(
        "source_file", "line_no", "policy_start_date").distinct().collect()
    want = {(r.source_file, r.line_no): _python_start(r.policy_start_date) for r in feed}
    assert got == want
