"""Approximate summaries for very large tables, with stated error bounds.

``percentile_approx`` keeps a bounded quantile summary per group (rank error
at most 1/accuracy of the rows) and merges partial summaries, so it never
holds all values the way an exact quantile must.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.sources.tables import policy_records

PERCENTILE_PROBS = [round(i / 100, 2) for i in range(1, 100)]


def approx_premium_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Premium at p = 0.01 .. 0.99, rank error at most n / accuracy (0.0001 n by default)."""
    v = F.col("premium_amount").cast("double")
    one = policy_records(spark, data_dir).agg(F.percentile_approx(v, PERCENTILE_PROBS, accuracy).alias("q"))
    probs = F.array(*[F.lit(p) for p in PERCENTILE_PROBS])
    return one.select(F.inline(F.arrays_zip(probs.alias("probability"), F.col("q").alias("value"))))


def approx_segment_premium_medians(spark: SparkSession, data_dir: str, accuracy: int = 1_000) -> DataFrame:
    """Exact row count and approximate median premium per segment (rank error <= n / accuracy)."""
    rows = policy_records(spark, data_dir).where(F.col("premium_amount").isNotNull())
    return rows.groupBy("policy_type", "location").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("premium_amount").cast("double"), 0.5, accuracy).alias("median"))
