"""Claim-workload report jobs over the typed policy table.

Each job reads ``policy_records`` from ``data_dir`` and returns its report.
The SQL constants state the same reports in plain SQL over a view named
``policy_records``; the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.plans import reports
from claimlens.sources.publish import publish
from claimlens.sources.tables import policy_records


def policy_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.policy_base(policy_records(spark, data_dir))


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.portfolio_kpis(reports.policy_base(policy_records(spark, data_dir)))


def segment_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_benchmark(reports.policy_base(policy_records(spark, data_dir)))


def segment_benchmark_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    base = reports.policy_base(policy_records(spark, data_dir))
    return reports.segment_benchmark(reports.fold_segments(base))


def segment_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    policies = policy_records(spark, data_dir)
    return reports.segment_pareto(policies, reports.policy_base(policies))


def segment_pareto_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment claim shares with segment names folded, so 'Urban ' and 'urban' count as one."""
    policies = policy_records(spark, data_dir)
    return reports.segment_pareto(reports.fold_segments(policies), reports.policy_base(policies))


def segment_pareto_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    policies = policy_records(spark, data_dir)
    return reports.segment_pareto(policies, reports.policy_base(policies), valid_only=True)


def claim_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.claim_deciles(reports.policy_base(policy_records(spark, data_dir)))


def tenure_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tenure_cohorts(reports.policy_base(policy_records(spark, data_dir)))


def segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_stability(reports.policy_base(policy_records(spark, data_dir)))


def top_bucket_share(spark: SparkSession, data_dir: str) -> DataFrame:
    base = reports.policy_base(policy_records(spark, data_dir))
    return reports.top_bucket_share(reports.claim_deciles(base))


def claim_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30% of policies with the most claims, in the order in which to review them."""
    return reports.claim_review_queue(reports.policy_base(policy_records(spark, data_dir)))


def invalid_policy_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected rows with their reasons to a quarantine table and return it."""
    return publish(reports.invalid_rows(policy_records(spark, data_dir)), "invalid_policy_quarantine")


def claim_workload_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven reports as tables and return each one's row count."""
    return reports.publish_reports(policy_records(spark, data_dir))


# The policy base in SQL: repeated ids are found over all rows first.
POLICY_BASE_CTE = """
dup_ids AS (SELECT id FROM policy_records GROUP BY id HAVING count(*) > 1),
policy_base AS (
  SELECT id AS policy_id, premium_amount, previous_claims, insurance_duration,
         policy_type, property_type, location,
         CASE WHEN previous_claims = 0 THEN '0' WHEN previous_claims = 1 THEN '1'
              WHEN previous_claims = 2 THEN '2' ELSE '3+' END AS claim_band,
         CASE WHEN insurance_duration BETWEEN 0 AND 1 THEN '0-1'
              WHEN insurance_duration IN (2, 3) THEN '2-3'
              WHEN insurance_duration IN (4, 5) THEN '4-5'
              WHEN insurance_duration > 5 THEN '6+'
              ELSE 'invalid_duration' END AS tenure_band,
         1 AS is_valid_duration, 1 AS is_valid_previous_claims,
         1 AS is_valid_premium_amount, 0 AS is_id_redundant
  FROM policy_records
  WHERE insurance_duration >= 0 AND previous_claims >= 0 AND premium_amount > 0
    AND id NOT IN (SELECT id FROM dup_ids)
)"""

POLICY_BASE_SQL = f"WITH {POLICY_BASE_CTE} SELECT * FROM policy_base"

PORTFOLIO_KPIS_SQL = f"""WITH {POLICY_BASE_CTE}
SELECT count(*) AS total_policies,
       CAST(sum(premium_amount) AS DOUBLE) AS total_premium,
       CAST(sum(previous_claims) AS BIGINT) AS total_claims,
       sum(previous_claims) / nullif(count(*), 0) AS avg_claims_per_policy,
       1000.0 * sum(previous_claims) / nullif(sum(premium_amount), 0) AS claims_per_1k_premium,
       100.0 * count(*) FILTER (WHERE previous_claims = 0) / nullif(count(*), 0) AS pct_policies_0_claims,
       100.0 * count(*) FILTER (WHERE previous_claims >= 3) / nullif(count(*), 0) AS pct_policies_3plus_claims
FROM policy_base"""

SEGMENT_BENCHMARK_SQL = f"""WITH {POLICY_BASE_CTE},
seg AS (SELECT policy_type, location, count(*) AS n, sum(previous_claims) AS c,
               sum(premium_amount) AS p FROM policy_base GROUP BY ALL),
tot AS (SELECT sum(n) AS bn, sum(c) AS bc, sum(p) AS bp FROM seg)
SELECT policy_type, location,
       c / nullif(n, 0) AS claims_per_policy,
       CAST(c AS BIGINT) AS total_claims, CAST(p AS DOUBLE) AS total_premium,
       100.0 * p / nullif(bp, 0) AS premium_share_pct,
       100.0 * c / nullif(bc, 0) AS claim_share_pct,
       (c / nullif(n, 0)) / nullif(bc / nullif(bn, 0), 0) AS lift_vs_portfolio_claims_per_policy
FROM seg, tot ORDER BY lift_vs_portfolio_claims_per_policy DESC NULLS LAST"""

SEGMENT_BENCHMARK_FOLDED_SQL = SEGMENT_BENCHMARK_SQL.replace(
    "SELECT policy_type, location, count(*) AS n",
    "SELECT strip_accents(lower(trim(policy_type, ' \t\n\r' || chr(160)))) AS policy_type, "
    "strip_accents(lower(trim(location, ' \t\n\r' || chr(160)))) AS location, count(*) AS n")

_PARETO_TAIL = """
tot AS (SELECT sum(previous_claims) AS bc FROM policy_base),
shares AS (SELECT policy_type, location, total_claim, 100.0 * c / nullif(bc, 0) AS claim_share_pct
           FROM seg, tot)
SELECT policy_type, location, total_claim, claim_share_pct,
       CAST(rank() OVER (ORDER BY claim_share_pct DESC NULLS LAST) AS INTEGER) AS ranking,
       sum(claim_share_pct) OVER (ORDER BY claim_share_pct DESC NULLS LAST
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_sum
FROM shares ORDER BY cumulative_sum"""

SEGMENT_PARETO_SQL = f"""WITH {POLICY_BASE_CTE},
seg AS (SELECT policy_type, location, count(*) AS total_claim, sum(previous_claims) AS c
        FROM policy_records GROUP BY ALL),{_PARETO_TAIL}"""

SEGMENT_PARETO_FOLDED_SQL = f"""WITH {POLICY_BASE_CTE},
seg AS (SELECT strip_accents(lower(trim(policy_type, ' \t\n\r' || chr(160)))) AS policy_type,
               strip_accents(lower(trim(location, ' \t\n\r' || chr(160)))) AS location,
               count(*) AS total_claim, sum(previous_claims) AS c
        FROM policy_records GROUP BY ALL),{_PARETO_TAIL}"""

SEGMENT_PARETO_VALID_SQL = f"""WITH {POLICY_BASE_CTE},
seg AS (SELECT policy_type, location, count(*) AS total_claim, sum(previous_claims) AS c
        FROM policy_base GROUP BY ALL),{_PARETO_TAIL}"""

CLAIM_DECILES_SQL = f"""WITH {POLICY_BASE_CTE},
b AS (SELECT previous_claims, ntile(10) OVER (ORDER BY previous_claims DESC) AS claim_bucket
      FROM policy_base),
g AS (SELECT claim_bucket, count(*) AS n, sum(previous_claims) AS c FROM b GROUP BY claim_bucket)
SELECT CAST(claim_bucket AS INTEGER) AS claim_bucket, n AS policies_in_policies,
       CAST(c AS BIGINT) AS claims_in_bucket,
       100.0 * c / nullif(sum(c) OVER (), 0) AS claim_share_pct_bucket
FROM g ORDER BY claim_bucket"""

CLAIM_REVIEW_QUEUE_SQL = f"""WITH {POLICY_BASE_CTE},
r AS (SELECT *, row_number() OVER w AS review_rank, ntile(10) OVER w AS claim_bucket,
        100.0 * sum(previous_claims) OVER w / nullif(sum(previous_claims) OVER (), 0) AS share
      FROM policy_base WINDOW w AS (ORDER BY previous_claims DESC, policy_id))
SELECT review_rank, policy_id, CAST(claim_bucket AS INTEGER) AS claim_bucket, policy_type, location,
       previous_claims, premium_amount, share AS cumulative_claim_share_pct
FROM r WHERE claim_bucket <= 3"""

TOP_BUCKET_SHARE_SQL = f"""WITH d AS ({CLAIM_DECILES_SQL})
SELECT sum(claim_share_pct_bucket) AS top_bucket_claim_share_pct,
       CAST(coalesce(sum(policies_in_policies), 0) AS BIGINT) AS top_bucket_policies
FROM d WHERE claim_bucket <= 3"""

TENURE_COHORTS_SQL = f"""WITH {POLICY_BASE_CTE},
g AS (SELECT tenure_band, count(*) AS n, sum(previous_claims) AS c, sum(premium_amount) AS p
      FROM policy_base GROUP BY tenure_band)
SELECT tenure_band AS tenure_bands, n AS policy_count, CAST(c AS BIGINT) AS total_claim,
       c / nullif(n, 0) AS claims_per_policy_band,
       100.0 * c / nullif(sum(c) OVER (), 0) AS claim_share_percent,
       100.0 * p / nullif(sum(p) OVER (), 0) AS premium_share_percent
FROM g"""

SEGMENT_STABILITY_SQL = f"""WITH {POLICY_BASE_CTE}
SELECT policy_type, location, count(*) AS total_policy_count,
       avg(previous_claims) AS average_claims,
       stddev_pop(previous_claims) AS standard_deviation_claims,
       stddev_pop(previous_claims) / nullif(avg(previous_claims), 0) AS coefficient_of_variation
FROM policy_base GROUP BY ALL"""

INVALID_POLICY_QUARANTINE_SQL = """
WITH dup_ids AS (SELECT id FROM policy_records GROUP BY id HAVING count(*) > 1),
t AS (SELECT r.*, list_filter([
        CASE WHEN r.id IN (SELECT id FROM dup_ids) THEN 'duplicate_id' END,
        CASE WHEN previous_claims IS NULL OR previous_claims < 0 THEN 'invalid_claims' END,
        CASE WHEN premium_amount IS NULL OR premium_amount <= 0 THEN 'invalid_premium' END,
        CASE WHEN insurance_duration IS NULL OR insurance_duration < 0 THEN 'invalid_duration' END
      ], lambda x: x IS NOT NULL) AS reasons FROM policy_records r)
SELECT * FROM t WHERE len(reasons) > 0"""
