"""How far the values of two tables lie apart, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.operators.running import running_totals


def _values(df: DataFrame, numbers: dict[str, Column], texts: Sequence[str], side: str) -> DataFrame:
    """Counts of each feature's values in one table; missing values have neither number nor text."""
    nothing, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")
    features = [F.struct(F.lit(name).alias("feature"), F.nanvl(c.cast("double"), nothing).alias("number"), no_text.alias("text"))
                for name, c in numbers.items()]
    features += [F.struct(F.lit(name).alias("feature"), nothing.alias("number"), F.col(name).alias("text")) for name in texts]
    long = df.select(F.inline(F.array(*features)))
    return long.groupBy("feature", "number", "text").agg(F.count(F.lit(1)).alias(side))


def distribution_distances(left: DataFrame, right: DataFrame, numbers: dict[str, Column], texts: Sequence[str]) -> DataFrame:
    """Distance between two tables' distributions of each feature, from 0 (equal) to 1 (apart).

    For ``numbers`` (feature names with their expressions) it is the largest gap
    between the two cumulative shares over all values; for ``texts`` (column
    names) half the sum of the shares' differences.  Running counts over the
    sorted values give the cumulative shares, so even a feature with a value of
    its own in every row is sorted by many tasks.  Returns ``feature``,
    ``left_null_pct``, ``right_null_pct``, ``distance`` and ``unseen``, the
    right table's rows whose text the left one doesn't have.
    """
    both = (_values(left, numbers, texts, "n_left").withColumn("n_right", F.lit(0).cast("bigint"))
            .unionByName(_values(right, numbers, texts, "n_right").withColumn("n_left", F.lit(0).cast("bigint")))
            .groupBy("feature", "number", "text").agg(F.sum("n_left").alias("n_left"), F.sum("n_right").alias("n_right")))
    order = [F.col("feature"), F.col("number"), F.col("text")]
    # Missing values sort first within their feature and are left out of the shares below.
    run = running_totals(both, order, {"n_left": "left_upto", "n_right": "right_upto"})
    missing = F.col("number").isNull() & F.col("text").isNull()
    totals = run.groupBy("feature").agg(
        *[F.sum(f"n_{s}").alias(f"{s}_all") for s in ("left", "right")],
        *[F.coalesce(F.sum(F.when(missing, F.col(f"n_{s}"))), F.lit(0)).alias(f"{s}_null") for s in ("left", "right")])
    earlier = Window.orderBy("feature").rowsBetween(Window.unboundedPreceding, -1)
    # One row per feature.
    totals = totals.select("*", *[(F.coalesce(F.sum(f"{s}_all").over(earlier), F.lit(0)) + F.col(f"{s}_null")).alias(f"{s}_before")
                                  for s in ("left", "right")])

    def share(side: str, count: Column) -> Column:
        return F.try_divide(count.cast("double"), F.col(f"{side}_all") - F.col(f"{side}_null"))

    upto = [share(s, F.col(f"{s}_upto") - F.col(f"{s}_before")) for s in ("left", "right")]
    own = [share(s, F.col(f"n_{s}")) for s in ("left", "right")]
    is_text = F.col("feature").isin(list(texts))
    found = run.join(F.broadcast(totals), "feature").where(~missing).groupBy("feature").agg(
        F.when(F.first(is_text), F.sum(F.abs(own[0] - own[1])) / 2).otherwise(F.max(F.abs(upto[0] - upto[1]))).alias("distance"),
        F.sum(F.when(F.col("n_left") == 0, F.col("n_right")).otherwise(0)).alias("unseen"))
    return totals.join(found, "feature", "left").select(
        "feature", *[F.try_divide(100.0 * F.col(f"{s}_null"), F.col(f"{s}_all")).alias(f"{s}_null_pct") for s in ("left", "right")],
        F.when((F.col("left_all") > F.col("left_null")) & (F.col("right_all") > F.col("right_null")), F.col("distance")).alias("distance"),
        F.when(is_text, F.coalesce("unseen", F.lit(0))).alias("unseen"))
