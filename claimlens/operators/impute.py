"""Fills for missing values.

Each fitted fill computes its statistic with one aggregate over the current
rows, brings the few fitted numbers (one per group at most, over a
categorical group column) to the driver, and applies them as literals.
Callers that have fitted several fills in one pass hand the numbers in.  The
resulting plan stays a chain of projections over the scan, with no join back
to the table, however many fills are chained.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.bands import (
    INCOME_BAND_EDGES,
    OCCUPATION_INCOME_CUTS,
    OCCUPATION_LABELS,
    cut_index,
    dependents_from_age,
    threshold_label,
)
from claimlens.operators.quantiles import quantiles, scalar_quantiles


def _literal_lookup(key: Column, values: Mapping) -> Column:
    """Value for the key from a small literal mapping; NULL when absent."""
    expr = None
    for k, v in values.items():
        if v is None:
            continue
        cond = key == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return F.lit(None) if expr is None else expr


def impute_from_thresholds(df: DataFrame, col: str = "occupation", source: str = "annual_income",
                           cuts: Sequence[float] = OCCUPATION_INCOME_CUTS,
                           labels: Sequence[str] = OCCUPATION_LABELS) -> DataFrame:
    """Fill a missing label from thresholds on another column (NULL source: first label)."""
    return df.withColumn(col, F.coalesce(F.col(col), threshold_label(F.col(source), cuts, labels)))


# Quantile of income used per occupation when income is missing.
INCOME_FILL_PROBS = {"Unemployed": 0.25, "Self-Employed": 0.5, "Employed": 0.5}


def fit_group_quantiles(df: DataFrame, col: str, by: str,
                        probs: Mapping[str, float]) -> dict[str, float | None]:
    """Per listed group, the interpolated quantile of ``col`` at that group's probability."""
    wanted = sorted(set(probs.values()))
    rows = df.where(F.col(by).isin(list(probs)))
    fitted = quantiles(rows, col, wanted, [by]).collect()
    out: dict[str, float | None] = {g: None for g in probs}
    for r in fitted:
        out[r[by]] = float(r["quantiles"][wanted.index(probs[r[by]])])
    return out


def impute_group_quantile(df: DataFrame, col: str = "annual_income", by: str = "occupation",
                          probs: Mapping[str, float] = INCOME_FILL_PROBS,
                          fitted: Mapping[str, float | None] | None = None) -> DataFrame:
    """Fill a missing value with its group's quantile; unlisted groups stay NULL."""
    fitted = fit_group_quantiles(df, col, by, probs) if fitted is None else fitted
    fill = _literal_lookup(F.col(by), fitted).cast(df.schema[col].dataType)
    return df.withColumn(col, F.coalesce(F.col(col), fill))


def impute_by_rules(df: DataFrame, col: str = "number_of_dependents", rule: Column | None = None) -> DataFrame:
    """Fill a missing value from a rule on other columns (default: dependents by age)."""
    rule = dependents_from_age(F.col("age")) if rule is None else rule
    return df.withColumn(col, F.coalesce(F.col(col), rule.cast(df.schema[col].dataType)))


def impute_mean(df: DataFrame, col: str = "health_score", mean: float | None = None) -> DataFrame:
    """Fill a missing value with the mean of the present ones."""
    mean = df.agg(F.avg(F.col(col).cast("double"))).first()[0] if mean is None else mean
    if mean is None:
        return df
    return df.withColumn(col, F.coalesce(F.col(col).cast("double"), F.lit(float(mean))))


def impute_median(df: DataFrame, col: str = "previous_claims", med: float | None = None) -> DataFrame:
    """Fill a missing value with the interpolated median; the column becomes double."""
    med = scalar_quantiles(df, col, [0.5])[0] if med is None else med
    filled = F.col(col).cast("double")
    if med is not None:
        filled = F.coalesce(filled, F.lit(float(med)))
    return df.withColumn(col, filled)


def impute_binned_median(df: DataFrame, col: str = "credit_score", source: str = "annual_income",
                         edges: Sequence[float] = INCOME_BAND_EDGES,
                         fitted: Mapping[int, float] | None = None) -> DataFrame:
    """Fill a missing value with the median of its right-closed ``source`` band."""
    if fitted is None:
        binned = df.withColumn("_band", cut_index(F.col(source), edges))
        fitted = {r["_band"]: float(r["quantiles"][0])
                  for r in quantiles(binned.where(F.col("_band").isNotNull()), col, [0.5], ["_band"]).collect()}
    fill = _literal_lookup(cut_index(F.col(source), edges), fitted)
    return df.withColumn(col, F.coalesce(F.col(col), fill.cast(df.schema[col].dataType)))


ROW_ID = "_row_id"


def with_row_ids(table: DataFrame) -> DataFrame:
    """Add ``ROW_ID`` to a table just read from Parquet files: a hash of each row's file and place."""
    return table.withColumn(ROW_ID, F.xxhash64("_metadata.file_path", "_metadata.row_index"))


def row_uniform(seed: int, cols: Sequence[str]) -> Column:
    """A uniform number in [0, 1) from a seeded hash of the row's values.

    Deterministic: recomputing a partition after an executor loss gives the
    same numbers, which ``rand()`` does not guarantee once rows move.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))


def impute_from_distribution(df: DataFrame, col: str = "customer_feedback", seed: int = 7,
                             counts: Mapping[str, int] | None = None) -> DataFrame:
    """Fill each missing value with an independent draw from the observed shares.

    The levels (few) and their shares are fitted in one aggregate; each row's
    draw comes from a seeded hash, mapped to the cumulative share ranges in label
    order.  The hash is of ``ROW_ID`` if the rows have it, so that equal rows
    draw independently, and of the row's values otherwise.
    """
    if counts is None:
        counts = dict(df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1))).collect())
    levels, total = sorted(counts), sum(counts.values())
    if total == 0:
        return df
    u = row_uniform(seed, [ROW_ID] if ROW_ID in df.columns else df.columns)
    cum = 0
    expr = None
    for level in levels[:-1]:
        cum += counts[level]
        cond = u < F.lit(cum / total)
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    last = F.lit(levels[-1])
    draw = last if expr is None else expr.otherwise(last)
    return df.withColumn(col, F.coalesce(F.col(col), draw))


def fill_constant(df: DataFrame, col: str, value) -> DataFrame:
    """Fill missing values with a constant, keeping the column type."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast(df.schema[col].dataType)))


def patch_cell(df: DataFrame, key: str, key_value, col: str, value) -> DataFrame:
    """Set one column on the rows with the given key."""
    return df.withColumn(col, F.when(F.col(key) == F.lit(key_value), F.lit(value))
                         .otherwise(F.col(col)).cast(df.schema[col].dataType))


def iqr_fences(df: DataFrame, col: str, k: float = 1.0,
               quartiles: tuple[float, float] | None = None) -> tuple[float | None, float | None]:
    """(q1 - k*iqr, q3 + k*iqr) with interpolated quartiles."""
    q1, q3 = scalar_quantiles(df, col, [0.25, 0.75]) if quartiles is None else quartiles
    if q1 is None:
        return None, None
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def outlier_condition(value: Column, low: float | None, high: float | None) -> Column:
    """On or beyond a fence; NULL values are never outliers."""
    if low is None:
        return F.lit(False)
    return F.coalesce((value >= F.lit(high)) | (value <= F.lit(low)), F.lit(False))


def iqr_outliers(df: DataFrame, col: str = "premium_amount", k: float = 1.0) -> DataFrame:
    """Rows on or beyond the k * IQR fences."""
    low, high = iqr_fences(df, col, k)
    return df.where(outlier_condition(F.col(col), low, high))


def iqr_trim(df: DataFrame, col: str = "premium_amount", k: float = 1.0,
             quartiles: tuple[float, float] | None = None) -> DataFrame:
    """Rows strictly inside the fences, and rows with a NULL value."""
    low, high = iqr_fences(df, col, k, quartiles)
    return df.where(~outlier_condition(F.col(col), low, high))
