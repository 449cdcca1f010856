"""Profiling jobs over the typed policy table and the column catalogue.

Null audits, completeness, per-column summaries, value counts, shares, exact
quantiles, cross tables, repeated-id audits and catalogue listings.  SQL
constants state the same results over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import profile, validate
from claimlens.operators.quantiles import quantile_columns
from claimlens.plans import profiling as plans
from claimlens.schema import NUMERIC_COLUMNS, TEXT_COLUMNS
from claimlens.sources.tables import column_catalog, policy_records


def null_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_percent(policy_records(spark, data_dir))


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_info(policy_records(spark, data_dir))


def load_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.completeness(policy_records(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.summarize_columns(policy_records(spark, data_dir), NUMERIC_COLUMNS)


def income_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = policy_records(spark, data_dir).where(F.col("occupation").isNotNull())
    return profile.summarize(rows, "annual_income", ["occupation"])


def income_where_occupation_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = policy_records(spark, data_dir).where(F.col("occupation").isNull())
    return profile.summarize(rows, "annual_income")


def grouped_numeric_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.grouped_summaries(policy_records(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(policy_records(spark, data_dir), TEXT_COLUMNS)


def feedback_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_shares(policy_records(spark, data_dir), "customer_feedback")


def premium_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.premium_quartiles(policy_records(spark, data_dir))


def income_quantiles_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = policy_records(spark, data_dir).where(F.col("occupation").isNotNull())
    groups = rows.select("occupation").distinct()
    qs = quantile_columns(rows, "annual_income", [0.25, 0.5, 0.75], ["q25", "q50", "q75"],
                          ["occupation"])
    return groups.join(qs, "occupation", "left")


def location_premium_income_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.location_stats(policy_records(spark, data_dir))


def policy_feedback_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.crosstab(policy_records(spark, data_dir), "policy_type", "customer_feedback")


def rows_missing_occupation_and_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    from claimlens.operators.relational import rows_missing
    return rows_missing(policy_records(spark, data_dir), ["occupation", "previous_claims"])


def duplicate_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.repeated_id_audit(policy_records(spark, data_dir))


def policy_first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.first_per_key(policy_records(spark, data_dir), "id")


def policy_lookup(spark: SparkSession, data_dir: str, policy_id: int | None = None) -> DataFrame:
    """Rows of one policy id; without an id, the id with the most rows is shown."""
    from claimlens.operators.relational import lookup_rows
    policies = policy_records(spark, data_dir)
    if policy_id is None:
        policy_id = plans.busiest_id(policies)
    return lookup_rows(policies, "id", policy_id)


def catalog_column_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.column_lists(column_catalog(spark, data_dir))


NULL_PERCENT_SQL = "SELECT column_name, 100.0 * missing / nullif(rows, 0) AS null_percent FROM (" + \
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
        + (f" OR {c} IN ('', ' ')" if c in TEXT_COLUMNS else "")
        + (f" OR isnan({c})" if c in ("annual_income", "health_score", "vehicle_age", "credit_score",
                                      "insurance_duration", "premium_amount") else "")
        + ") AS missing, count(*) AS rows FROM policy_records"
        for c in ["id", "age", "gender", "annual_income", "marital_status", "number_of_dependents",
                  "education_level", "occupation", "health_score", "location", "policy_type",
                  "previous_claims", "vehicle_age", "credit_score", "insurance_duration",
                  "policy_start_date", "customer_feedback", "smoking_status", "exercise_frequency",
                  "property_type", "premium_amount"]) + ")"

_SUMMARY = ("count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, "
            "CAST(min({v}) AS DOUBLE) AS min, quantile_cont({v}, 0.25) AS q25, "
            "quantile_cont({v}, 0.5) AS q50, quantile_cont({v}, 0.75) AS q75, "
            "CAST(max({v}) AS DOUBLE) AS max")

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, " + _SUMMARY.format(v=f"CAST({c} AS DOUBLE)") + " FROM policy_records"
    for c in NUMERIC_COLUMNS)

INCOME_BY_OCCUPATION_SQL = ("SELECT occupation, " + _SUMMARY.format(v="annual_income")
                            + " FROM policy_records WHERE occupation IS NOT NULL GROUP BY occupation")

INCOME_WHERE_OCCUPATION_MISSING_SQL = ("SELECT " + _SUMMARY.format(v="annual_income")
                                       + " FROM policy_records WHERE occupation IS NULL")

GROUPED_NUMERIC_SUMMARIES_SQL = " UNION ALL ".join(
    f"SELECT '{g}' AS group_column, CAST({g} AS VARCHAR) AS group_value, '{m}' AS measure, "
    + _SUMMARY.format(v=f"CAST({m} AS DOUBLE)")
    + f" FROM policy_records WHERE {g} IS NOT NULL GROUP BY {g}"
    for g, m in [("marital_status", "number_of_dependents"), ("exercise_frequency", "health_score"),
                 ("smoking_status", "health_score"), ("insurance_duration", "previous_claims")])

VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS row_count FROM policy_records "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in TEXT_COLUMNS)

FEEDBACK_SHARES_SQL = """SELECT customer_feedback, count(*) AS row_count,
  count(*) / sum(count(*)) OVER () AS share
FROM policy_records WHERE customer_feedback IS NOT NULL GROUP BY customer_feedback"""

PREMIUM_QUANTILES_SQL = """SELECT quantile_cont(premium_amount, 0.25) AS q1,
  quantile_cont(premium_amount, 0.5) AS median, quantile_cont(premium_amount, 0.75) AS q3,
  quantile_cont(premium_amount, 0.75) - quantile_cont(premium_amount, 0.25) AS iqr
FROM policy_records"""

INCOME_QUANTILES_BY_OCCUPATION_SQL = """SELECT occupation,
  quantile_cont(annual_income, 0.25) AS q25, quantile_cont(annual_income, 0.5) AS q50,
  quantile_cont(annual_income, 0.75) AS q75
FROM policy_records WHERE occupation IS NOT NULL GROUP BY occupation"""

LOCATION_PREMIUM_INCOME_STATS_SQL = """SELECT location,
  min(premium_amount) AS premium_amount_min, avg(premium_amount) AS premium_amount_mean,
  quantile_cont(premium_amount, 0.5) AS premium_amount_median, max(premium_amount) AS premium_amount_max,
  min(annual_income) AS annual_income_min, avg(annual_income) AS annual_income_mean,
  quantile_cont(annual_income, 0.5) AS annual_income_median, max(annual_income) AS annual_income_max
FROM policy_records WHERE location IS NOT NULL GROUP BY location"""

POLICY_FEEDBACK_CROSSTAB_SQL = """WITH r AS (SELECT policy_type, customer_feedback FROM policy_records
  WHERE policy_type IS NOT NULL AND customer_feedback IS NOT NULL),
a AS (SELECT DISTINCT policy_type FROM r), b AS (SELECT DISTINCT customer_feedback FROM r)
SELECT a.policy_type, b.customer_feedback,
  (SELECT count(*) FROM r WHERE r.policy_type = a.policy_type
     AND r.customer_feedback = b.customer_feedback) AS row_count
FROM a, b"""

TABLE_INFO_SQL = """WITH n AS (SELECT count(*) AS rows, """ + ", ".join(
    f"count({c}) AS c{i}" for i, c in enumerate(
        ["id", "age", "gender", "annual_income", "marital_status", "number_of_dependents",
         "education_level", "occupation", "health_score", "location", "policy_type",
         "previous_claims", "vehicle_age", "credit_score", "insurance_duration",
         "policy_start_date", "customer_feedback", "smoking_status", "exercise_frequency",
         "property_type", "premium_amount"])) + " FROM policy_records) " + " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, c{i} AS non_null_count, "
    f"rows AS row_count FROM n"
    for i, (c, t) in enumerate([
        ("id", "bigint"), ("age", "int"), ("gender", "string"), ("annual_income", "double"),
        ("marital_status", "string"), ("number_of_dependents", "int"),
        ("education_level", "string"), ("occupation", "string"), ("health_score", "double"),
        ("location", "string"), ("policy_type", "string"), ("previous_claims", "int"),
        ("vehicle_age", "double"), ("credit_score", "double"), ("insurance_duration", "double"),
        ("policy_start_date", "timestamp"), ("customer_feedback", "string"),
        ("smoking_status", "string"), ("exercise_frequency", "string"),
        ("property_type", "string"), ("premium_amount", "double")]))

LOAD_COMPLETENESS_AUDIT_SQL = (f"SELECT column_name, non_null_count AS total_non_null_count, "
                               f"row_count AS total_record FROM ({TABLE_INFO_SQL})")

ROWS_MISSING_OCCUPATION_AND_CLAIMS_SQL = """SELECT * FROM policy_records
WHERE occupation IS NULL AND previous_claims IS NULL"""

DUPLICATE_ID_AUDIT_SQL = """WITH c AS (SELECT id, count(*) AS copies FROM policy_records GROUP BY id HAVING count(*) > 1),
v AS (SELECT id, count(*) AS versions FROM (SELECT DISTINCT * FROM policy_records) GROUP BY id)
SELECT c.id, c.copies, v.versions FROM c JOIN v USING (id)"""

CATALOG_COLUMN_LISTS_SQL = """SELECT table_schema, table_name,
  string_agg(column_name, ',' ORDER BY ordinal_position) AS column_list,
  CAST(count(*) AS INTEGER) AS column_count
FROM column_catalog GROUP BY table_schema, table_name"""
