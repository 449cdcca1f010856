"""Ranking, running shares and equal-count buckets without a global sort.

``equal_count_buckets`` gives the same bucket sizes and sums as
``ntile(n) OVER (ORDER BY value DESC)`` but never orders policy-level rows:
it counts rows per distinct value (a partial aggregate), lays the values out
as runs of positions, and intersects each run with the bucket ranges.  Only
the distinct-value table is ordered, and its size is bounded by the number of
distinct values, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, measure: str, name: str = "ranking") -> DataFrame:
    """Rank of already aggregated rows by ``measure``, largest first.

    Ties share a rank and the next rank skips; NULL ranks last.  Use on
    grouped results only: the window has no partition key.
    """
    w = Window.orderBy(F.desc_nulls_last(measure))
    return df.withColumn(name, F.rank().over(w))


def cumulative_share(df: DataFrame, measure: str, name: str = "cumulative_sum") -> DataFrame:
    """Running sum of ``measure`` from the largest value down, over aggregated rows.

    The frame is RANGE, so rows with equal values get the same running total.
    """
    w = (Window.orderBy(F.desc_nulls_last(measure))
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(name, F.sum(measure).over(w))


def bucket_of_position(pos: Column, q: Column, r: Column) -> Column:
    """1-based bucket of a 0-based position; the first r buckets hold q+1 rows."""
    big = r * (q + 1)
    return F.when(pos < big, F.floor(pos / (q + 1)) + 1).otherwise(
        r + F.floor((pos - big) / F.when(q > 0, q)) + 1).cast("int")


def _bucket_start(b: Column, q: Column, r: Column) -> Column:
    return (b - 1) * q + F.least(b - 1, r)


def _bucket_end(b: Column, q: Column, r: Column) -> Column:
    return b * q + F.least(b, r)


def equal_count_buckets(df: DataFrame, value: str, n: int = 10) -> DataFrame:
    """Split rows into ``n`` equal-count buckets by ``value``, largest first.

    Bucket b takes the next q or q+1 rows (q = rows div n, the first rows mod n
    buckets get the extra row), as ``ntile``.  Which of several tied rows lands
    in which bucket does not change the output.  Returns one row per non-empty
    bucket: ``claim_bucket``, ``policies_in_policies`` (rows) and
    ``claims_in_bucket`` (sum of ``value``).
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_k"))
    ordered = Window.orderBy(F.desc_nulls_last(value)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    laid = counts.withColumns({
        "_end": F.sum("_k").over(ordered),
        "_total": F.sum("_k").over(Window.partitionBy()),
    })
    q = F.floor(F.col("_total") / F.lit(n))
    r = F.col("_total") % F.lit(n)
    laid = laid.withColumns({"_start": F.col("_end") - F.col("_k"), "_q": q, "_r": r})
    q, r = F.col("_q"), F.col("_r")
    first = bucket_of_position(F.col("_start"), q, r)
    last = bucket_of_position(F.col("_end") - 1, q, r)
    pieces = laid.withColumn("claim_bucket", F.explode(F.sequence(first, last)))
    b = F.col("claim_bucket")
    overlap = (F.least(F.col("_end"), _bucket_end(b, q, r))
               - F.greatest(F.col("_start"), _bucket_start(b, q, r)))
    pieces = pieces.withColumn("_o", overlap)
    return pieces.groupBy("claim_bucket").agg(
        F.sum("_o").cast("bigint").alias("policies_in_policies"),
        F.sum(F.col("_o") * F.col(value)).cast("bigint").alias("claims_in_bucket"))
