"""Cleaning jobs: each drop and fill of the recipe applied alone to the whole
typed table, the whole recipe, its null audit trail and its row loss.

SQL constants state the exact steps over a view named ``policy_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.bands import INCOME_BAND_EDGES, cut_label, interval_labels
from claimlens.functions.convert import parse_utc_timestamp, time_of_day
from claimlens.operators import impute, relational
from claimlens.operators.quantiles import quantiles
from claimlens.plans import cleaning
from claimlens.plans import reports as report_plans
from claimlens.sources.publish import publish
from claimlens.sources.tables import policy_feed, policy_records


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.drop_all_null(
        policy_records(spark, data_dir),
        ["occupation", "previous_claims", "credit_score", "number_of_dependents"])


def drop_incomplete_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.drop_any_null(policy_records(spark, data_dir),
                                    ["age", "marital_status", "vehicle_age"])


def drop_text_nan_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.drop_sentinel(policy_records(spark, data_dir), "occupation", "nan")


def fill_occupation_from_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.impute_from_thresholds(policy_records(spark, data_dir))


def fill_income_by_occupation_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.impute_group_quantile(policy_records(spark, data_dir))


def fill_dependents_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.impute_by_rules(policy_records(spark, data_dir))


def fill_health_score_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.impute_mean(policy_records(spark, data_dir), "health_score")


def fill_claims_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.impute_median(policy_records(spark, data_dir), "previous_claims")


def fill_credit_score_by_income_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.impute_binned_median(policy_records(spark, data_dir))


def fill_feedback_by_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    policies = impute.with_row_ids(policy_records(spark, data_dir))
    return impute.impute_from_distribution(policies, "customer_feedback", seed=42).drop(impute.ROW_ID)


def fill_missing_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.fill_constant(policy_records(spark, data_dir), "insurance_duration", 5.0)


def premium_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.iqr_outliers(policy_records(spark, data_dir), "premium_amount", 1.0)


def premium_iqr_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.iqr_trim(policy_records(spark, data_dir), "premium_amount", 1.0)


def income_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per right-closed income band, empty bands as 0, plus the NULL band."""
    policies = policy_records(spark, data_dir)
    counts = (policies.select(cut_label(F.col("annual_income")).alias("income_band"))
              .groupBy("income_band").agg(F.count(F.lit(1)).alias("row_count")))
    labels = spark.createDataFrame([(b,) for b in interval_labels(INCOME_BAND_EDGES)] + [(None,)],
                                   "income_band string")
    joined = labels.join(counts, labels["income_band"].eqNullSafe(counts["income_band"]), "left")
    return joined.select(labels["income_band"],
                         F.coalesce(counts["row_count"], F.lit(0)).cast("bigint").alias("row_count"))


def start_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC start instant and time of day of each distinct feed line."""
    lines = policy_feed(spark, data_dir).select("source_file", "line_no", "policy_start_date")
    lines = lines.dropDuplicates(["source_file", "line_no"])
    ts = parse_utc_timestamp(F.col("policy_start_date"))
    return lines.select("source_file", "line_no", ts.alias("start_utc"),
                        time_of_day(ts).alias("start_time"))


def income_fill_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income count, mean and median per occupation before and after the two fills."""
    before = policy_records(spark, data_dir)
    after = impute.impute_group_quantile(impute.impute_from_thresholds(before))

    def stats(df: DataFrame, stage: str) -> DataFrame:
        rows = df.where(F.col("occupation").isNotNull())
        m = rows.groupBy("occupation").agg(F.count("annual_income").alias("count"),
                                           F.avg("annual_income").alias("mean"))
        med = quantiles(rows, "annual_income", [0.5], ["occupation"]).select(
            "occupation", F.col("quantiles")[0].alias("median"))
        return m.join(med, "occupation", "left").select(
            F.lit(stage).alias("stage"), "occupation", "count", "mean", "median")

    return stats(before, "before").unionByName(stats(after, "after"))


def clean_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table; equal rows draw their missing feedback independently."""
    return cleaning.clean_policies(impute.with_row_ids(policy_records(spark, data_dir))).drop(impute.ROW_ID)


def cleaning_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = policy_records(spark, data_dir)
    return cleaning.row_loss(raw, clean_policies(spark, data_dir))


def cleaning_null_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    _, frames = cleaning.clean_policies(impute.with_row_ids(policy_records(spark, data_dir)), audit=True)
    return cleaning.null_audit_trail([(name, frame.drop(impute.ROW_ID)) for name, frame in frames])


def cleaned_claim_workload_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven reports computed on the cleaned table; return their row counts."""
    cleaned = publish(clean_policies(spark, data_dir), "cleaned_policies")
    return report_plans.publish_reports(cleaning.as_report_input(cleaned), prefix="cleaned_")


_ALL = "SELECT * FROM policy_records"

DROP_SPARSE_ROWS_SQL = _ALL + """ WHERE NOT (occupation IS NULL AND previous_claims IS NULL
  AND credit_score IS NULL AND number_of_dependents IS NULL)"""

DROP_INCOMPLETE_DEMOGRAPHICS_SQL = _ALL + """ WHERE age IS NOT NULL AND marital_status IS NOT NULL
  AND vehicle_age IS NOT NULL"""

DROP_TEXT_NAN_OCCUPATION_SQL = _ALL + " WHERE occupation IS DISTINCT FROM 'nan'"

FILL_OCCUPATION_FROM_INCOME_SQL = """SELECT * REPLACE (coalesce(occupation,
  CASE WHEN annual_income IS NULL OR annual_income <= 8071 THEN 'Unemployed'
       WHEN annual_income <= 44127 THEN 'Self-Employed' ELSE 'Employed' END) AS occupation)
FROM policy_records"""

FILL_INCOME_BY_OCCUPATION_QUANTILE_SQL = """WITH f AS (
  SELECT 'Unemployed' AS occ, (SELECT quantile_cont(annual_income, 0.25) FROM policy_records
                               WHERE occupation = 'Unemployed') AS v
  UNION ALL SELECT 'Self-Employed', (SELECT quantile_cont(annual_income, 0.5) FROM policy_records
                                     WHERE occupation = 'Self-Employed')
  UNION ALL SELECT 'Employed', (SELECT quantile_cont(annual_income, 0.5) FROM policy_records
                                WHERE occupation = 'Employed'))
SELECT r.* REPLACE (coalesce(r.annual_income, f.v) AS annual_income)
FROM policy_records r LEFT JOIN f ON r.occupation = f.occ"""

FILL_DEPENDENTS_BY_AGE_SQL = """SELECT * REPLACE (CAST(coalesce(number_of_dependents,
  CASE WHEN age <= 20 THEN 0 WHEN age <= 30 THEN 2 WHEN age > 30 THEN 3 END) AS INTEGER)
  AS number_of_dependents) FROM policy_records"""

FILL_HEALTH_SCORE_MEAN_SQL = """SELECT * REPLACE (coalesce(health_score,
  (SELECT avg(health_score) FROM policy_records)) AS health_score) FROM policy_records"""

FILL_CLAIMS_MEDIAN_SQL = """SELECT * REPLACE (coalesce(CAST(previous_claims AS DOUBLE),
  (SELECT quantile_cont(previous_claims, 0.5) FROM policy_records)) AS previous_claims)
FROM policy_records"""

_BAND = """CASE WHEN annual_income > 0 AND annual_income <= 10000 THEN 0
  WHEN annual_income > 10000 AND annual_income <= 30000 THEN 1
  WHEN annual_income > 30000 AND annual_income <= 60000 THEN 2
  WHEN annual_income > 60000 AND annual_income <= 100000 THEN 3
  WHEN annual_income > 100000 THEN 4 END"""

FILL_CREDIT_SCORE_BY_INCOME_BIN_SQL = f"""WITH b AS (SELECT *, {_BAND} AS band FROM policy_records),
m AS (SELECT band, quantile_cont(credit_score, 0.5) AS v FROM b WHERE band IS NOT NULL GROUP BY band)
SELECT b.* EXCLUDE (band) REPLACE (coalesce(b.credit_score, m.v) AS credit_score)
FROM b LEFT JOIN m ON b.band = m.band"""

FILL_MISSING_DURATION_SQL = """SELECT * REPLACE (coalesce(insurance_duration, 5.0) AS insurance_duration)
FROM policy_records"""

_FENCES = """f AS (SELECT quantile_cont(premium_amount, 0.25) AS q1, quantile_cont(premium_amount, 0.75) AS q3
  FROM policy_records)"""

PREMIUM_IQR_OUTLIERS_SQL = f"""WITH {_FENCES}
SELECT r.* FROM policy_records r, f
WHERE r.premium_amount >= f.q3 + (f.q3 - f.q1) OR r.premium_amount <= f.q1 - (f.q3 - f.q1)"""

PREMIUM_IQR_TRIM_SQL = f"""WITH {_FENCES}
SELECT r.* FROM policy_records r, f
WHERE NOT coalesce(r.premium_amount >= f.q3 + (f.q3 - f.q1)
                   OR r.premium_amount <= f.q1 - (f.q3 - f.q1), false)"""

INCOME_BAND_COUNTS_SQL = """WITH b AS (SELECT CASE WHEN annual_income > 0 AND annual_income <= 10000 THEN '(0, 10000]'
  WHEN annual_income > 10000 AND annual_income <= 30000 THEN '(10000, 30000]'
  WHEN annual_income > 30000 AND annual_income <= 60000 THEN '(30000, 60000]'
  WHEN annual_income > 60000 AND annual_income <= 100000 THEN '(60000, 100000]'
  WHEN annual_income > 100000 THEN '(100000, inf)' END AS income_band FROM policy_records),
l AS (SELECT * FROM (VALUES ('(0, 10000]'), ('(10000, 30000]'), ('(30000, 60000]'),
  ('(60000, 100000]'), ('(100000, inf)'), (NULL)) t(income_band))
SELECT l.income_band, (SELECT count(*) FROM b WHERE b.income_band IS NOT DISTINCT FROM l.income_band)
  AS row_count FROM l"""

INCOME_FILL_BEFORE_AFTER_SQL = """WITH occ AS (
  SELECT * REPLACE (coalesce(occupation,
    CASE WHEN annual_income IS NULL OR annual_income <= 8071 THEN 'Unemployed'
         WHEN annual_income <= 44127 THEN 'Self-Employed' ELSE 'Employed' END) AS occupation)
  FROM policy_records),
f AS (SELECT 'Unemployed' AS o, (SELECT quantile_cont(annual_income, 0.25) FROM occ WHERE occupation = 'Unemployed') AS v
  UNION ALL SELECT 'Self-Employed', (SELECT quantile_cont(annual_income, 0.5) FROM occ WHERE occupation = 'Self-Employed')
  UNION ALL SELECT 'Employed', (SELECT quantile_cont(annual_income, 0.5) FROM occ WHERE occupation = 'Employed')),
after AS (SELECT occ.occupation, coalesce(occ.annual_income, f.v) AS annual_income
  FROM occ LEFT JOIN f ON occ.occupation = f.o)
SELECT 'before' AS stage, occupation, count(annual_income) AS count, avg(annual_income) AS mean,
  quantile_cont(annual_income, 0.5) AS median FROM policy_records WHERE occupation IS NOT NULL GROUP BY occupation
UNION ALL
SELECT 'after', occupation, count(annual_income), avg(annual_income), quantile_cont(annual_income, 0.5)
FROM after WHERE occupation IS NOT NULL GROUP BY occupation"""
