"""Profiling jobs against their SQL statements, and quantile edge cases."""

from __future__ import annotations

import pytest

from claimlens.jobs import profiling as jobs
from claimlens.operators import quantiles
from tests.conftest import assert_matches_sql

CASES = [
    ("null_percent", jobs.NULL_PERCENT_SQL),
    ("table_info", jobs.TABLE_INFO_SQL),
    ("load_completeness_audit", jobs.LOAD_COMPLETENESS_AUDIT_SQL),
    ("describe_numeric", jobs.DESCRIBE_NUMERIC_SQL),
    ("income_by_occupation", jobs.INCOME_BY_OCCUPATION_SQL),
    ("income_where_occupation_missing", jobs.INCOME_WHERE_OCCUPATION_MISSING_SQL),
    ("grouped_numeric_summaries", jobs.GROUPED_NUMERIC_SUMMARIES_SQL),
    ("value_counts", jobs.VALUE_COUNTS_SQL),
    ("feedback_shares", jobs.FEEDBACK_SHARES_SQL),
    ("premium_quantiles", jobs.PREMIUM_QUANTILES_SQL),
    ("income_quantiles_by_occupation", jobs.INCOME_QUANTILES_BY_OCCUPATION_SQL),
    ("location_premium_income_stats", jobs.LOCATION_PREMIUM_INCOME_STATS_SQL),
    ("policy_feedback_crosstab", jobs.POLICY_FEEDBACK_CROSSTAB_SQL),
    ("rows_missing_occupation_and_claims", jobs.ROWS_MISSING_OCCUPATION_AND_CLAIMS_SQL),
    ("duplicate_id_audit", jobs.DUPLICATE_ID_AUDIT_SQL),
    ("catalog_column_lists", jobs.CATALOG_COLUMN_LISTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_profile_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("limit", [None, 0])
def test_quantile_plans_agree(spark, limit):
    rows = [(g, float(v)) for g in ("a", "b") for v in range(1, 5 if g == "a" else 12)]
    rows += [("a", None), ("c", 7.0), (None, 1.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: [round(x, 6) for x in r.quantiles]
           for r in quantiles.quantiles(df, "v", [0.25, 0.5, 0.75], ["g"], distinct_limit=limit).collect()}
    assert got["a"] == [1.75, 2.5, 3.25]
    assert got["b"] == [3.5, 6.0, 8.5]
    assert got["c"] == [7.0, 7.0, 7.0]
    assert got[None] == [1.25, 1.5, 1.75]
    one = quantiles.scalar_quantiles(df.where("g = 'a'"), "v", [0.25, 0.5, 0.75], distinct_limit=limit)
    assert [round(x, 6) for x in one] == [1.75, 2.5, 3.25]


def test_policy_lookup_returns_all_copies(spark, small_dir):
    from claimlens.sources.tables import policy_records
    policies = policy_records(spark, small_dir)
    got = jobs.policy_lookup(spark, small_dir)
    pid = got.first()["id"]
    assert got.count() == policies.where(f"id = {pid}").count() >= 1
    assert jobs.policy_lookup(spark, small_dir, -5).count() == 0


def test_first_per_key_keeps_whole_rows(spark, odd_dir):
    from claimlens.sources.tables import policy_records
    policies = policy_records(spark, odd_dir)
    kept = jobs.policy_first_per_key(spark, odd_dir)
    assert kept.count() == policies.select("id").distinct().count()
    assert kept.subtract(policies).count() == 0
