"""Exact quantiles with linear interpolation, grouped or not.

The quantile at probability p of n sorted values v[0..n-1] is
``v[lo] + (pos - lo) * (v[hi] - v[lo])`` with ``pos = p * (n - 1)``,
``lo = floor(pos)``, ``hi = ceil(pos)``.

Two plans give the same answer:

* Few distinct values per group (checked with ``approx_count_distinct``):
  count rows per distinct value (partial aggregate), then ``percentile`` with
  those counts as frequencies.  Its buffer holds one entry per distinct value.
* Many distinct values (a key-like or continuous column at scale): the
  distinct values are range-partitioned, checkpointed, and given exact rank
  ranges from per-partition running counts plus partition offsets; only the
  few rows whose rank range holds a target rank are kept.  No task ever holds
  more than one range partition of distinct values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.session import ensure_checkpoint_dir
from claimlens.sources.publish import saved

# Above this many distinct values in one group, quantiles switch to the rank plan.
DISTINCT_LIMIT = 500_000


def _value_counts(df: DataFrame, value: str | Column, by: Sequence[str]) -> DataFrame:
    v = F.col(value) if isinstance(value, str) else value
    return (df.select(*by, v.cast("double").alias("_v"))
            .where(F.col("_v").isNotNull() & ~F.isnan("_v"))
            .groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_k")))


def _max_distinct(df: DataFrame, value: str | Column, by: Sequence[str]) -> int:
    v = F.col(value) if isinstance(value, str) else value
    est = F.approx_count_distinct(v.cast("double"))
    if by:
        row = df.groupBy(*by).agg(est.alias("d")).agg(F.max("d")).first()
    else:
        row = df.agg(est).first()
    return int(row[0] or 0)


def _by_frequency(counts: DataFrame, probs: Sequence[float], by: Sequence[str]) -> DataFrame:
    q = F.percentile(F.col("_v"), [float(p) for p in probs], F.col("_k"))
    grouped = counts.groupBy(*by) if by else counts.groupBy()
    return grouped.agg(q.alias("quantiles"), F.sum("_k").alias("n"))


def _by_rank(counts: DataFrame, probs: Sequence[float], by: Sequence[str]) -> DataFrame:
    spark = counts.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = (counts.repartitionByRange(parts, *by, "_v")
            .withColumn("_pid", F.spark_partition_id())
            .checkpoint())
    chunk_keys = ["_pid", *by]
    within = Window.partitionBy(*chunk_keys).orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    laid = laid.withColumn("_cum", F.sum("_k").over(within))
    chunks = laid.groupBy(*chunk_keys).agg(F.sum("_k").alias("_chunk"))
    group_w = Window.partitionBy(*by) if by else Window.partitionBy()
    chunks = chunks.withColumns({
        "_offset": F.coalesce(F.sum("_chunk").over(group_w.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)),
        "n": F.sum("_chunk").over(group_w),
    }).drop("_chunk")
    chunks = chunks.select(*[F.col(k).alias(f"_chunk_{k}") for k in chunk_keys], "_offset", "n")
    same = [F.col(k).eqNullSafe(F.col(f"_chunk_{k}")) for k in chunk_keys]
    ranked = laid.join(chunks, same).withColumns({
        "_start": F.col("_offset") + F.col("_cum") - F.col("_k"),
    }).withColumn("_end", F.col("_start") + F.col("_k") - 1)
    pos = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    targets = F.array(*[F.floor(x) for x in pos] + [F.ceil(x) for x in pos])
    hits = ranked.where(F.exists(targets, lambda t: t.between(F.col("_start"), F.col("_end"))))
    aggs = [F.first("n").alias("n")]
    for i, p in enumerate(probs):
        x = F.lit(float(p)) * (F.col("n") - 1)
        lo, hi = F.floor(x), F.ceil(x)
        aggs.append(F.max(F.when(lo.between(F.col("_start"), F.col("_end")), F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(hi.between(F.col("_start"), F.col("_end")), F.col("_v"))).alias(f"_hi{i}"))
        aggs.append(F.first(x - lo).alias(f"_f{i}"))
    grouped = hits.groupBy(*by) if by else hits.groupBy()
    res = grouped.agg(*aggs)
    qs = [F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))
          for i in range(len(probs))]
    return res.select(*by, F.array(*qs).alias("quantiles"), "n")


def quantiles(df: DataFrame, value: str | Column, probs: Sequence[float],
              by: Sequence[str] = (), distinct_limit: int | None = None) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``by``.

    Returns ``*by, quantiles array<double>, n bigint`` with one row per group
    that has at least one non-NULL value (no row at all when ungrouped and
    empty, in which case callers see NULLs through an outer aggregate).
    """
    by = list(by)
    limit = DISTINCT_LIMIT if distinct_limit is None else distinct_limit
    counts = _value_counts(df, value, by)
    if limit > 0 and _max_distinct(df, value, by) <= limit:
        return _by_frequency(counts, probs, by)
    return _by_rank(counts, probs, by)


def quantile_columns(df: DataFrame, value: str | Column, probs: Sequence[float],
                     names: Sequence[str], by: Sequence[str] = (),
                     distinct_limit: int | None = None) -> DataFrame:
    """``quantiles`` with one named double column per probability."""
    q = quantiles(df, value, probs, by, distinct_limit)
    return q.select(*by, *[F.col("quantiles")[i].alias(n) for i, n in enumerate(names)])


def scalar_quantiles(df: DataFrame, value: str | Column, probs: Sequence[float],
                     distinct_limit: int | None = None) -> list[float | None]:
    """Fitted quantiles as Python numbers (a handful of values reach the driver)."""
    row = quantiles(df, value, probs, (), distinct_limit).first()
    if row is None or row["quantiles"] is None:
        return [None] * len(probs)
    return [None if x is None else float(x) for x in row["quantiles"]]


def median(df: DataFrame, value: str | Column, distinct_limit: int | None = None) -> float | None:
    return scalar_quantiles(df, value, [0.5], distinct_limit)[0]


class Fitted(NamedTuple):
    """Figures of one group of values: their number, mean and quantiles by probability."""

    n: int
    mean: float
    quantiles: dict[float, float]


def fit_together(df: DataFrame, columns: Mapping[str, tuple[Column, Column]], probs: Sequence[float],
                 distinct_limit: int | None = None) -> dict[str, dict[str | None, Fitted]]:
    """Fit several columns, each by groups of its own, in one pass over the rows.

    ``columns`` maps a name to a value and the group that the row belongs to.
    The pass counts rows per name, group and distinct value; all figures come from
    these counts.  Returns the figures by name and by the group's text.  NULL and
    NaN values don't count, and a group without others is absent.
    """
    items = [F.struct(F.lit(name).alias("name"), group.cast("string").alias("group"), value.cast("double").alias("_v"))
             for name, (value, group) in columns.items()]
    by = ["name", "group"]
    counts = saved(_value_counts(df.select(F.inline(F.array(*items))), "_v", by), "value-counts")
    sizes = counts.groupBy(*by).agg(F.count(F.lit(1)).alias("distinct"), (F.sum(F.col("_v") * F.col("_k")) / F.sum("_k")).alias("mean"))
    means = {(r["name"], r["group"]): r for r in sizes.collect()}
    limit = DISTINCT_LIMIT if distinct_limit is None else distinct_limit
    plan = _by_frequency if max((r["distinct"] for r in means.values()), default=0) <= limit else _by_rank
    out: dict[str, dict[str | None, Fitted]] = {name: {} for name in columns}
    for r in plan(counts, probs, by).collect():
        out[r["name"]][r["group"]] = Fitted(r["n"], means[r["name"], r["group"]]["mean"], dict(zip(probs, r["quantiles"])))
    return out
