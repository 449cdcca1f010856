"""Claim-workload reports: SQL statements and a hand-worked case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimlens.functions.scalar import fold_text
from claimlens.jobs import reports as jobs
from claimlens.plans import reports
from claimlens.schema import POLICY_SCHEMA
from tests.conftest import assert_matches_sql

CASES = [
    ("policy_base", jobs.POLICY_BASE_SQL),
    ("portfolio_kpis", jobs.PORTFOLIO_KPIS_SQL),
    ("segment_benchmark", jobs.SEGMENT_BENCHMARK_SQL),
    ("segment_benchmark_folded", jobs.SEGMENT_BENCHMARK_FOLDED_SQL),
    ("segment_pareto", jobs.SEGMENT_PARETO_SQL),
    ("segment_pareto_folded", jobs.SEGMENT_PARETO_FOLDED_SQL),
    ("segment_pareto_valid", jobs.SEGMENT_PARETO_VALID_SQL),
    ("claim_deciles", jobs.CLAIM_DECILES_SQL),
    ("claim_review_queue", jobs.CLAIM_REVIEW_QUEUE_SQL),
    ("top_bucket_share", jobs.TOP_BUCKET_SHARE_SQL),
    ("tenure_cohorts", jobs.TENURE_COHORTS_SQL),
    ("segment_stability", jobs.SEGMENT_STABILITY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), data_dir, sql)


def _hand_rows(spark):
    rows = [
        (1, "A", "X", 0, 0.0, 100.0), (2, "A", "X", 2, 1.0, 300.0),
        (3, "A", "Y", 1, 2.0, 200.0), (4, "A", "Y", 1, 3.0, 200.0),
        (5, "B", "X", 5, 5.0, 500.0), (6, "B", "X", 1, 6.0, 300.0),
        (7, "B", "Y", 0, 9.0, 400.0), (8, "B", "Y", 4, 4.0, 0.0),
        (9, "A", "X", None, 2.0, 100.0), (10, "A", "Y", 0, -1.0, 100.0),
        (11, "B", "X", 1, 1.0, 100.0), (11, "B", "X", 1, 1.0, None),
    ]
    df = spark.createDataFrame(
        rows, "id bigint, policy_type string, location string, previous_claims int, "
              "insurance_duration double, premium_amount double")
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in POLICY_SCHEMA.fields
             if f.name not in df.columns]
    return df.select("*", *extra).withColumn("property_type", F.lit("House"))


def _tuples(df, ndigits=6):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, ndigits) if isinstance(v, float) else v for v in r))
    return out


def test_hand_worked_reports(spark):
    policies = _hand_rows(spark)
    base = reports.policy_base(policies)
    assert sorted(r.policy_id for r in base.collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert _tuples(reports.portfolio_kpis(base)) == [
        (7, 2000.0, 10, 1.428571, 5.0, 28.571429, 14.285714)]
    assert _tuples(reports.segment_benchmark(base)) == [
        ("B", "X", 3.0, 6, 800.0, 40.0, 60.0, 2.1),
        ("A", "X", 1.0, 2, 400.0, 20.0, 20.0, 0.7),
        ("A", "Y", 1.0, 2, 400.0, 20.0, 20.0, 0.7),
        ("B", "Y", 0.0, 0, 400.0, 20.0, 0.0, 0.0)]
    assert _tuples(reports.segment_pareto(policies, base)) == [
        ("B", "X", 4, 80.0, 1, 80.0), ("B", "Y", 2, 40.0, 2, 120.0),
        ("A", "X", 3, 20.0, 3, 160.0), ("A", "Y", 3, 20.0, 3, 160.0)]
    assert _tuples(reports.segment_pareto(policies, base, valid_only=True)) == [
        ("B", "X", 2, 60.0, 1, 60.0), ("A", "X", 2, 20.0, 2, 100.0),
        ("A", "Y", 2, 20.0, 2, 100.0), ("B", "Y", 1, 0.0, 4, 100.0)]
    deciles = reports.claim_deciles(base)
    assert [(r.policies_in_policies, r.claims_in_bucket) for r in deciles.collect()] == [
        (1, 5), (1, 2), (1, 1), (1, 1), (1, 1), (1, 0), (1, 0)]
    assert sorted(_tuples(reports.tenure_cohorts(base))) == [
        ("0-1", 2, 2, 1.0, 20.0, 20.0), ("2-3", 2, 2, 1.0, 20.0, 20.0),
        ("4-5", 1, 5, 5.0, 50.0, 25.0), ("6+", 2, 1, 0.5, 10.0, 35.0)]
    assert sorted(_tuples(reports.segment_stability(base))) == [
        ("A", "X", 2, 1.0, 1.0, 1.0), ("A", "Y", 2, 1.0, 0.0, 0.0),
        ("B", "X", 2, 3.0, 2.0, 0.666667), ("B", "Y", 1, 0.0, 0.0, None)]
    assert _tuples(reports.top_bucket_share(deciles)) == [(80.0, 3)]


@pytest.mark.parametrize("n_rows", [0, 1, 7, 10, 23, 101])
def test_buckets_equal_ntile(spark, n_rows):
    from pyspark.sql import Window
    rows = [(i, (i * 7919) % 5) for i in range(n_rows)]
    df = spark.createDataFrame(rows, "policy_id bigint, previous_claims int")
    got = sorted(_tuples(reports.claim_deciles(df).select(
        "claim_bucket", "policies_in_policies", "claims_in_bucket")))
    w = Window.orderBy(F.desc("previous_claims"), "policy_id")
    want = (df.withColumn("claim_bucket", F.ntile(10).over(w)).groupBy("claim_bucket")
            .agg(F.count("*").alias("n"), F.sum("previous_claims").alias("c")))
    assert got == sorted(_tuples(want))


def test_quarantine_plus_base_is_input(spark, small_dir):
    from claimlens.sources.tables import policy_records
    policies = policy_records(spark, small_dir)
    bad = reports.invalid_rows(policies).count()
    good = reports.policy_base(policies).count()
    assert bad + good == policies.count()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_quarantine_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(jobs.invalid_policy_quarantine(spark, data_dir), data_dir,
                       jobs.INVALID_POLICY_QUARANTINE_SQL)


def test_folded_text_has_no_accents_however_written(spark):
    # Made-up spellings of one word: composed, decomposed, in capitals and with spaces.
    words = ["Suburb\u00e1n", "Suburba\u0301n", "\u00a0SUBURBA\u0301N ", "suburban"]
    rows = spark.createDataFrame([(w,) for w in words], "w string").select(fold_text(F.col("w")))
    assert {r[0] for r in rows.collect()} == {"suburban"}
