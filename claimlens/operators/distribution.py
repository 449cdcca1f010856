"""Distribution figures: histograms, kernel density, quantile bins, box figures.

Bin edges and bandwidths are fitted with one small aggregate (a handful of
numbers reach the driver); counting rows into bins is a partial aggregate on
the bin number, so the shuffle carries one row per bin per map task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.quantiles import quantile_columns, scalar_quantiles


def auto_bins(df: DataFrame, value: str) -> tuple[float | None, float | None, int, int]:
    """(min, max, n, k): bin count by the smaller width of Sturges and Freedman-Diaconis.

    Sturges' width is range / (log2(n) + 1); Freedman-Diaconis' is
    2 * IQR * n^(-1/3) with interpolated quartiles; Sturges alone when the IQR
    is 0.  k = ceil(range / width), at least 1.
    """
    v = F.col(value).cast("double")
    row = df.agg(F.min(v), F.max(v), F.count(v)).first()
    lo, hi, n = row[0], row[1], int(row[2])
    if n == 0:
        return None, None, 0, 0
    span = hi - lo
    if span <= 0:
        return lo, hi, n, 1
    sturges = span / (math.log2(n) + 1)
    q1, q3 = scalar_quantiles(df, value, [0.25, 0.75])
    iqr = (q3 - q1) if q1 is not None else 0.0
    width = sturges
    if iqr > 0:
        width = min(sturges, 2.0 * iqr * n ** (-1.0 / 3.0))
    return lo, hi, n, max(1, int(math.ceil(span / width)))


def _edge(lo: float, width: float, i: Column) -> Column:
    return F.lit(lo) + i.cast("double") * F.lit(width)


def bin_index(value: Column, lo: float, hi: float, k: int) -> Column:
    """Bin of an equal-width layout of k bins over [lo, hi]: [lower, upper), last closed.

    The estimate floor((x - lo) / width) is corrected by one bin where rounding
    put x on the wrong side of a computed edge, so bins agree with the edges
    reported next to them.
    """
    width = (hi - lo) / k if k > 0 else 0.0
    if width <= 0:
        return F.when(value.isNotNull(), F.lit(0))
    est = F.least(F.greatest(F.floor((value - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(k - 1))
    est = F.when(value < _edge(lo, width, est), est - 1).otherwise(est)
    est = F.when((est < k - 1) & (value >= _edge(lo, width, est + 1)), est + 1).otherwise(est)
    # greatest/least skip NULL, so a NULL value must be kept out explicitly.
    return F.when(value.isNotNull(), est.cast("int"))


def bin_layout(spark: SparkSession, lo: float, hi: float, k: int) -> DataFrame:
    """One row per bin with its edges (a k-row table built from a range)."""
    width = (hi - lo) / k
    i = F.col("id")
    upper = F.when(i == k - 1, F.lit(hi)).otherwise(_edge(lo, width, i + 1))
    return spark.range(k).select(i.cast("int").alias("bin"), _edge(lo, width, i).alias("lower"),
                                 upper.alias("upper"))


def histogram(df: DataFrame, value: str) -> DataFrame:
    """Equal-width histogram with automatic width: bin, lower, upper, row_count, density."""
    spark = df.sparkSession
    lo, hi, n, k = auto_bins(df, value)
    if n == 0:
        return spark.createDataFrame([], "bin int, lower double, upper double, row_count bigint, density double")
    v = F.col(value).cast("double")
    counts = (df.select(bin_index(v, lo, hi, k).alias("bin")).where(F.col("bin").isNotNull())
              .groupBy("bin").agg(F.count(F.lit(1)).alias("row_count")))
    width = (hi - lo) / k
    layout = bin_layout(spark, lo, hi, k)
    out = layout.join(counts, "bin", "left").withColumn(
        "row_count", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint"))
    dens = F.col("row_count") / F.lit(n * width) if width > 0 else F.lit(None).cast("double")
    return out.withColumn("density", dens).orderBy("bin")


def shared_bin_counts(df: DataFrame, sample: DataFrame, value: str) -> DataFrame:
    """Counts of a table and of a sample of it on the table's histogram bins."""
    spark = df.sparkSession
    lo, hi, n, k = auto_bins(df, value)
    if n == 0:
        return spark.createDataFrame([], "bin int, lower double, upper double, full_count bigint, sample_count bigint")
    v = F.col(value).cast("double")

    def count(frame: DataFrame, name: str) -> DataFrame:
        return (frame.select(bin_index(v, lo, hi, k).alias("bin")).where(F.col("bin").isNotNull())
                .groupBy("bin").agg(F.count(F.lit(1)).alias(name)))

    out = (bin_layout(spark, lo, hi, k)
           .join(count(df, "full_count"), "bin", "left")
           .join(count(sample, "sample_count"), "bin", "left"))
    return out.select("bin", "lower", "upper",
                      F.coalesce("full_count", F.lit(0)).cast("bigint").alias("full_count"),
                      F.coalesce("sample_count", F.lit(0)).cast("bigint").alias("sample_count")
                      ).orderBy("bin")


# Kernel sums: bins a sixteenth of the bandwidth wide, and eight terms of the series in each.
_BINS_PER_BANDWIDTH, _TERMS = 16, 8


def density_curve(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, Scott-style bandwidth.

    Values are counted into narrow bins.  With u the distance from a grid point to
    a bin's middle and d that from the middle to a value, in bandwidths, the kernel
    exp(-(u - d)^2 / 2) is exp(-u^2 / 2) * exp(-d^2 / 2) * exp(u * d), so a bin
    needs only the sums of exp(-d^2 / 2) * d^j to add all its values to a grid point.
    As d is 1/32 at most, the relative error is below 1e-9 within 8 bandwidths of a
    value and below 1e-6 within 16, where the kernel has fallen to 1e-56.  The cost
    after the one pass over the rows depends on the number of bins alone.
    """
    spark = df.sparkSession
    v = F.col(value).cast("double")
    row = df.agg(F.min(v), F.max(v), F.count(v), F.stddev_samp(v)).first()
    lo, hi, n, s = row[0], row[1], int(row[2]), row[3]
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    if n == 0:
        return spark.createDataFrame([], "point int, x double, density double")
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    xs = grid.withColumn("x", F.lit(lo) + F.col("point").cast("double") * F.lit(step))
    if s is None or s == 0 or n < 2:
        return xs.withColumn("density", F.lit(None).cast("double"))
    h = s * n ** (-0.2)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    place = (v - F.lit(lo)) / F.lit(h / _BINS_PER_BANDWIDTH)
    binned = (df.where(v.isNotNull()).select(place.alias("place"), F.floor(place).alias("bin"))
              .select("bin", ((F.col("place") - F.col("bin") - 0.5) / _BINS_PER_BANDWIDTH).alias("d")))
    weight, d = F.exp(-F.col("d") * F.col("d") / 2), F.col("d")
    power, moments = weight, []
    for j in range(_TERMS):
        moments.append(F.sum(power).alias(f"m{j}"))
        power = power * d
    bins = binned.groupBy("bin").agg(*moments)
    spread = bins.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    middle = (F.col("bin") + 0.5) / _BINS_PER_BANDWIDTH
    u = F.col("u")
    series = F.col(f"m{_TERMS - 1}")
    for j in range(_TERMS - 1, 0, -1):
        series = F.col(f"m{j - 1}") + series * u / j
    sums = (spread.withColumn("u", F.col("point") * F.lit(step / h) - middle)
            .groupBy("point").agg(F.sum(F.exp(-u * u / 2) * series).alias("total")))
    return (xs.join(sums, "point", "left")
            .select("point", "x", (F.coalesce("total", F.lit(0.0)) * F.lit(norm)).alias("density"))
            .orderBy("point"))


def quantile_edges(df: DataFrame, value: str, q: int = 5) -> list[float]:
    """Distinct interpolated quantile edges at 0, 1/q, ..., 1 (repeated edges merged)."""
    probs = [i / q for i in range(q + 1)]
    edges = scalar_quantiles(df, value, probs)
    if edges[0] is None:
        return []
    out: list[float] = []
    for e in edges:
        if not out or e != out[-1]:
            out.append(e)
    return out


def qcut_index(value: Column, edges: Sequence[float]) -> Column:
    """Right-closed quantile bin: the number of inner edges below the value.

    The first bin also holds the minimum; values outside [first, last] edge
    and NULL get NULL.
    """
    if not edges:
        return F.lit(None).cast("int")
    inner = F.array(*[F.lit(float(e)) for e in edges[1:-1]]) if len(edges) > 2 else \
        F.array().cast("array<double>")
    idx = F.size(F.filter(inner, lambda e: e < value))
    inside = (value >= F.lit(float(edges[0]))) & (value <= F.lit(float(edges[-1])))
    return F.when(inside, idx).cast("int")


def quantile_bins(df: DataFrame, value: str, q: int = 5) -> tuple[DataFrame, list[float]]:
    """Row counts of the right-closed quantile bins, every bin listed; and the edges."""
    spark = df.sparkSession
    edges = quantile_edges(df, value, q)
    if not edges:
        empty = spark.createDataFrame([], "bin int, lower double, upper double, row_count bigint")
        return empty, edges
    nb = max(1, len(edges) - 1)
    lowers = edges[:-1] if len(edges) > 1 else edges
    uppers = edges[1:] if len(edges) > 1 else edges
    layout = spark.createDataFrame(
        [(i, float(lowers[i]), float(uppers[i])) for i in range(nb)],
        "bin int, lower double, upper double")
    counts = (df.select(qcut_index(F.col(value).cast("double"), edges).alias("bin"))
              .where(F.col("bin").isNotNull()).groupBy("bin")
              .agg(F.count(F.lit(1)).alias("row_count")))
    out = layout.join(counts, "bin", "left").withColumn(
        "row_count", F.coalesce("row_count", F.lit(0)).cast("bigint")).orderBy("bin")
    return out, edges


def box_figures(df: DataFrame, by: str, value: str, whis: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier count of ``value`` per ``by`` group.

    Whiskers are the furthest values within ``whis`` IQRs of the quartiles.
    """
    rows = df.where(F.col(by).isNotNull() & F.col(value).isNotNull()).select(
        by, F.col(value).cast("double").alias("_v"))
    qs = quantile_columns(rows, "_v", [0.25, 0.5, 0.75], ["q1", "median", "q3"], [by])
    lo_f = F.col("q1") - F.lit(whis) * (F.col("q3") - F.col("q1"))
    hi_f = F.col("q3") + F.lit(whis) * (F.col("q3") - F.col("q1"))
    joined = rows.join(qs, by)
    # Values below the lower whisker are exactly those below the lower fence,
    # and likewise above, so one pass gives whiskers and outliers.
    return joined.groupBy(by).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(F.col("_v") >= lo_f, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= hi_f, F.col("_v"))).alias("upper_whisker"),
        F.count_if((F.col("_v") < lo_f) | (F.col("_v") > hi_f)).alias("outliers"))
