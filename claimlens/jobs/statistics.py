"""Statistics jobs: correlations, chi-squared screens, distribution figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.convert import MICROS_PER_DAY
from claimlens.functions.scalar import FEEDBACK_CODES, GENDER_CODES, map_values
from claimlens.operators import distribution, stats
from claimlens.operators.distribution import qcut_index, quantile_bins
from claimlens.operators.drift import distribution_distances
from claimlens.schema import KEY, NUMERIC_COLUMNS, TARGET, TEXT_COLUMNS
from claimlens.sources.tables import policy_records, quote_requests


def claims_gender_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    code = map_values(F.col("gender"), GENDER_CODES)
    out = stats.correlate_with(policy_records(spark, data_dir), "previous_claims", [code], ["gender"])
    return out.select("r", "n_pairs")


def correlate_with_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.correlate_with(policy_records(spark, data_dir), "premium_amount",
                                NUMERIC_COLUMNS, NUMERIC_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.correlation_matrix(policy_records(spark, data_dir), NUMERIC_COLUMNS)


def correlations_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    code = map_values(F.col("customer_feedback"), FEEDBACK_CODES)
    features = {c: F.col(c) for c in NUMERIC_COLUMNS}
    features["feedback_code"] = code
    targets = {"previous_claims": F.col("previous_claims"), "credit_score": F.col("credit_score"),
               "feedback_code": code}
    return stats.correlation_table(policy_records(spark, data_dir), targets, features)


def quote_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far quote requests differ from the policies that premium models learn from, by feature.

    Start dates count by their UTC time of day, as the models use them.
    """
    numbers = {c: F.col(c) for c in NUMERIC_COLUMNS if c not in (KEY, TARGET)}
    numbers["policy_start_date"] = F.pmod(F.unix_micros("policy_start_date"), F.lit(MICROS_PER_DAY))
    found = distribution_distances(policy_records(spark, data_dir), quote_requests(spark, data_dir), numbers, TEXT_COLUMNS)
    return found.toDF("feature", "policies_null_pct", "quotes_null_pct", "distance", "unseen_quotes")


def chi_square_feedback_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    features = [c for c in TEXT_COLUMNS if c != "customer_feedback"]
    return stats.chi_square_screen(policy_records(spark, data_dir), features, "customer_feedback")


def chi_square_smoking_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.chi_square_cells(policy_records(spark, data_dir), "smoking_status", "customer_feedback")


def premium_quintile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    bins, _ = quantile_bins(policy_records(spark, data_dir), "premium_amount", 5)
    return bins


def chi_square_premium_bins(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    policies = policy_records(spark, data_dir).where(F.col("premium_amount").isNotNull())
    edges = distribution.quantile_edges(policies, "premium_amount", 5)
    binned = policies.withColumn("_bin", qcut_index(F.col("premium_amount"), edges))
    res = stats.chi_square_screen(binned, TEXT_COLUMNS, "_bin")
    return res.select("feature", "chi2", "p_value", "dof",
                      (F.col("p_value") < F.lit(alpha)).alias("significant"))


def premium_box_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.box_figures(policy_records(spark, data_dir), "gender", "premium_amount")


def premium_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.histogram(policy_records(spark, data_dir), "premium_amount")


def income_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.histogram(policy_records(spark, data_dir), "annual_income")


def premium_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.density_curve(policy_records(spark, data_dir), "premium_amount", 200)


def _pearson_sql(y: str, x: str) -> str:
    return (f"regr_sxy({y}, {x}) / nullif(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0)")


CLAIMS_GENDER_CORRELATION_SQL = """WITH t AS (SELECT CAST(previous_claims AS DOUBLE) AS y,
  CASE gender WHEN 'Male' THEN 0.0 WHEN 'Female' THEN 1.0 END AS x FROM policy_records)
SELECT """ + _pearson_sql("y", "x") + " AS r, regr_count(y, x) AS n_pairs FROM t"

CORRELATE_WITH_PREMIUM_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    + _pearson_sql("premium_amount", f"CAST({c} AS DOUBLE)")
    + f" AS r, regr_count(premium_amount, CAST({c} AS DOUBLE)) AS n_pairs FROM policy_records"
    for c in NUMERIC_COLUMNS)

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    + _pearson_sql(f"CAST({b} AS DOUBLE)", f"CAST({a} AS DOUBLE)") + " AS r FROM policy_records"
    for a in NUMERIC_COLUMNS for b in NUMERIC_COLUMNS)

_FEEDBACK_CODE = "CASE customer_feedback WHEN 'Poor' THEN 0.0 WHEN 'Average' THEN 1.0 WHEN 'Good' THEN 2.0 END"

CORRELATIONS_BY_TARGET_SQL = "WITH t AS (SELECT *, " + _FEEDBACK_CODE + \
    " AS feedback_code FROM policy_records) " + " UNION ALL ".join(
        f"SELECT '{t}' AS target, '{c}' AS column_name, "
        + _pearson_sql(f"CAST({t} AS DOUBLE)", f"CAST({c} AS DOUBLE)")
        + f" AS r, regr_count(CAST({t} AS DOUBLE), CAST({c} AS DOUBLE)) AS n_pairs FROM t"
        for t in ["previous_claims", "credit_score", "feedback_code"]
        for c in NUMERIC_COLUMNS + ["feedback_code"])

PREMIUM_QUINTILE_BINS_SQL = """WITH q AS (SELECT quantile_cont(premium_amount, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS e
  FROM policy_records),
d AS (SELECT list_distinct(e) AS e FROM q),
s AS (SELECT list_sort(e) AS e FROM d),
b AS (SELECT i - 1 AS bin, e[i] AS lower, e[i + 1] AS upper, e FROM s, range(1, len(e)) t(i))
SELECT CAST(bin AS INTEGER) AS bin, lower, upper,
  (SELECT count(*) FROM policy_records r WHERE r.premium_amount <= upper
     AND (r.premium_amount > lower OR (bin = 0 AND r.premium_amount >= lower))) AS row_count
FROM b"""

PREMIUM_BOX_BY_GENDER_SQL = """WITH q AS (SELECT gender, quantile_cont(premium_amount, 0.25) AS q1,
  quantile_cont(premium_amount, 0.5) AS median, quantile_cont(premium_amount, 0.75) AS q3
  FROM policy_records WHERE gender IS NOT NULL AND premium_amount IS NOT NULL GROUP BY gender)
SELECT q.gender, q1, median, q3,
  min(premium_amount) FILTER (WHERE premium_amount >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(premium_amount) FILTER (WHERE premium_amount <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE premium_amount < q1 - 1.5 * (q3 - q1) OR premium_amount > q3 + 1.5 * (q3 - q1)) AS outliers
FROM policy_records r JOIN q USING (gender) WHERE premium_amount IS NOT NULL
GROUP BY q.gender, q1, median, q3"""


def _histogram_sql(col: str) -> str:
    v = f"CAST({col} AS DOUBLE)"
    return f"""WITH s AS (SELECT count(v) AS n, min(v) AS lo, max(v) AS hi,
    quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
  FROM (SELECT {v} AS v FROM policy_records) WHERE v IS NOT NULL),
w AS (SELECT *, (hi - lo) / (log2(n) + 1) AS st, 2 * (q3 - q1) * pow(n, -1.0 / 3) AS fd FROM s),
k AS (SELECT *, CASE WHEN hi - lo <= 0 THEN 1 ELSE greatest(1, CAST(ceil((hi - lo) /
    (CASE WHEN q3 - q1 > 0 THEN least(st, fd) ELSE st END)) AS BIGINT)) END AS k FROM w WHERE n > 0),
b AS (SELECT i AS bin, lo + i * ((hi - lo) / k) AS lower,
    CASE WHEN i = k - 1 THEN hi ELSE lo + (i + 1) * ((hi - lo) / k) END AS upper,
    k, n, (hi - lo) / k AS width FROM k, range(0, k) t(i)),
c AS (SELECT bin, lower, upper, k, n, width, (SELECT count(*) FROM policy_records r
    WHERE {v} >= lower AND ({v} < upper OR (bin = k - 1 AND {v} <= upper))) AS row_count FROM b)
SELECT CAST(bin AS INTEGER) AS bin, lower, upper, row_count,
  CASE WHEN width > 0 THEN row_count / (n * width) END AS density FROM c"""


PREMIUM_HISTOGRAM_SQL = _histogram_sql("premium_amount")
INCOME_HISTOGRAM_SQL = _histogram_sql("annual_income")

PREMIUM_DENSITY_CURVE_SQL = """WITH v AS (SELECT premium_amount AS x FROM policy_records WHERE premium_amount IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) AS sd FROM v),
g AS (SELECT i AS point, lo + i * ((hi - lo) / 199) AS gx, n, sd * pow(n, -0.2) AS h
      FROM s, range(0, 200) t(i) WHERE n > 0)
SELECT CAST(point AS INTEGER) AS point, gx AS x,
  CASE WHEN h > 0 THEN (SELECT sum(exp(-((g.gx - v.x) / g.h) * ((g.gx - v.x) / g.h) / 2)) FROM v)
       / (n * h * sqrt(2 * pi())) END AS density
FROM g"""

_NUMBERS = [c for c in NUMERIC_COLUMNS if c not in (KEY, TARGET)]
_MICROS = f"epoch_us(policy_start_date) % {MICROS_PER_DAY}"


def _drift_values(table: str) -> str:
    rows = [f"SELECT '{c}' AS feature, CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS x, "
            f"NULL AS t FROM {table}" for c in _NUMBERS]
    rows += [f"SELECT 'policy_start_date', CAST({_MICROS} AS DOUBLE), NULL FROM {table}"]
    return " UNION ALL ".join(rows + [f"SELECT '{c}', NULL, {c} FROM {table}" for c in TEXT_COLUMNS])


QUOTE_FEATURE_DRIFT_SQL = f"""WITH p AS ({_drift_values('policy_records')}), q AS ({_drift_values('quote_requests')}),
v AS (SELECT feature, x, t, sum(a) AS a, sum(b) AS b FROM (SELECT *, 1 AS a, 0 AS b FROM p UNION ALL SELECT *, 0, 1 FROM q)
      GROUP BY ALL),
s AS (SELECT *, sum(a) OVER f AS all_a, sum(b) OVER f AS all_b, sum(a) OVER w AS upto_a, sum(b) OVER w AS upto_b
      FROM v WHERE x IS NOT NULL OR t IS NOT NULL
      WINDOW f AS (PARTITION BY feature), w AS (PARTITION BY feature ORDER BY x, t)),
d AS (SELECT feature, CASE WHEN min(all_a) > 0 AND min(all_b) > 0 THEN
        CASE WHEN count(t) > 0 THEN sum(abs(a / all_a - b / all_b)) / 2 ELSE max(abs(upto_a / all_a - upto_b / all_b)) END
        END AS distance, sum(b) FILTER (WHERE a = 0) AS unseen FROM s GROUP BY feature),
n AS (SELECT feature, 100.0 * sum(a) FILTER (WHERE x IS NULL AND t IS NULL) / sum(a) AS pn,
        100.0 * sum(b) FILTER (WHERE x IS NULL AND t IS NULL) / sum(b) AS qn FROM v GROUP BY feature)
SELECT feature, coalesce(pn, 0) AS policies_null_pct, coalesce(qn, 0) AS quotes_null_pct, distance,
  CASE WHEN feature IN ('{"', '".join(TEXT_COLUMNS)}') THEN CAST(coalesce(unseen, 0) AS BIGINT) END AS unseen_quotes
FROM n LEFT JOIN d USING (feature)"""
