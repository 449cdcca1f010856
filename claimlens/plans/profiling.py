"""Profiling compositions: grouped summaries, quartiles, per-location figures,
repeated-id audit and catalogue column lists."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators import profile, validate
from claimlens.operators.quantiles import quantile_columns

# (group column, measure) pairs summarised by the cleaning notes.
SUMMARY_PAIRS = [("marital_status", "number_of_dependents"),
                 ("exercise_frequency", "health_score"),
                 ("smoking_status", "health_score"),
                 ("insurance_duration", "previous_claims")]


def grouped_summaries(df: DataFrame, pairs: Sequence[tuple[str, str]] = SUMMARY_PAIRS) -> DataFrame:
    """describe-style figures of each measure within each non-NULL group value."""
    parts = [df.where(F.col(g).isNotNull()).select(
        F.lit(g).alias("group_column"), F.col(g).cast("string").alias("group_value"),
        F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
        for g, m in pairs]
    long = reduce(lambda a, b: a.unionByName(b), parts)
    return profile.summarize(long, "value", ["group_column", "group_value", "measure"])


def one_row_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                      names: Sequence[str]) -> DataFrame:
    """Quantiles as a single row, NULLs when there are no values."""
    q = quantile_columns(df, value, probs, names)
    return df.sparkSession.range(1).select(*[q.select(n).scalar().alias(n) for n in names])


def premium_quartiles(df: DataFrame, value: str = "premium_amount") -> DataFrame:
    """q1, median, q3 and iqr of the premium."""
    q = one_row_quantiles(df, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    return q.withColumn("iqr", F.col("q3") - F.col("q1"))


def location_stats(df: DataFrame, by: str = "location",
                   measures: Sequence[str] = ("premium_amount", "annual_income")) -> DataFrame:
    """min, mean, median and max of each measure per group, named column_stat."""
    rows = df.where(F.col(by).isNotNull())
    aggs = []
    for m in measures:
        v = F.col(m).cast("double")
        aggs += [F.min(v).alias(f"{m}_min"), F.avg(v).alias(f"{m}_mean"), F.max(v).alias(f"{m}_max")]
    out = rows.groupBy(by).agg(*aggs)
    for m in measures:
        med = quantile_columns(rows, m, [0.5], [f"{m}_median"], [by])
        out = out.join(med, by, "left")
    cols = [by]
    for m in measures:
        cols += [f"{m}_min", f"{m}_mean", f"{m}_median", f"{m}_max"]
    return out.select(*cols)


def repeated_id_audit(df: DataFrame, key: str = "id") -> DataFrame:
    """Ids on more than one row: row count and number of distinct row versions.

    Only rows of repeated ids reach the distinct step (a semi join first), so
    the full-row shuffle is limited to them.
    """
    dups = validate.repeated_keys(df, key)
    dup_rows = df.join(dups.select(key), key, "left_semi")
    versions = dup_rows.distinct().groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
    return dups.join(versions, key).select(key, "copies", "versions")


def busiest_id(df: DataFrame, key: str = "id"):
    """The key with the most rows (smallest such key on ties)."""
    row = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
           .orderBy(F.desc("_n"), key).select(key).first())
    return None if row is None else row[0]


def column_lists(catalog: DataFrame) -> DataFrame:
    """Each table's column names in declared order, joined by ','."""
    ordered = F.array_sort(F.collect_list(F.struct("ordinal_position", "column_name")))
    return catalog.groupBy("table_schema", "table_name").agg(
        F.array_join(F.transform(ordered, lambda s: s["column_name"]), ",").alias("column_list"),
        F.count(F.lit(1)).cast("int").alias("column_count"))
