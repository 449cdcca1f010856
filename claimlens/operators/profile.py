"""Column profiles: null audits, completeness, summaries, value counts, cross tables.

Per-column profiles are computed in one aggregate over all columns and then
turned into one row per column with ``inline`` (or ``unpivot``), so a table is
scanned once however many columns it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.operators.quantiles import quantile_columns
from claimlens.functions.scalar import ratio

SUMMARY_COLUMNS = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def _is_missing(df: DataFrame, name: str) -> F.Column:
    """NULL, NaN, exactly '' or exactly one space."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        return c.isNull() | c.isin("", " ")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_percent(df: DataFrame) -> DataFrame:
    """Percent of missing values per column; blank strings count as missing."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     ratio(F.col(f"_m{i}"), F.col("_rows"), 100).alias("null_percent"))
            for i, c in enumerate(df.columns)]
    return one.select(F.inline(F.array(*rows)))


def table_info(df: DataFrame) -> DataFrame:
    """Position, name, SQL type name and non-NULL count of each column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"_n{i}").alias("non_null_count"),
                     F.col("_rows").alias("row_count"))
            for i, f in enumerate(df.schema.fields)]
    return one.select(F.inline(F.array(*rows)))


def completeness(df: DataFrame) -> DataFrame:
    """Non-NULL count of every column and the table's row count."""
    info = table_info(df)
    return info.select("column_name", F.col("non_null_count").alias("total_non_null_count"),
                       F.col("row_count").alias("total_record"))


def long_form(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (),
              name: str = "column_name", value: str = "value",
              cast: str | None = "double") -> DataFrame:
    """One row per input row and column: ``*ids, name, value``."""
    vals = [F.col(c).cast(cast) if cast else F.col(c) for c in cols]
    sel = df.select(*ids, *[v.alias(c) for v, c in zip(vals, cols)])
    return sel.unpivot(list(ids), list(cols), name, value)


def summarize(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of ``value`` per group.

    Every group of ``by`` present in ``df`` gets a row, also when all its values
    are NULL (count 0, other figures NULL).  Group keys should be non-NULL.
    """
    by = list(by)
    v = F.col(value).cast("double")
    grouped = df.groupBy(*by) if by else df.groupBy()
    moments = grouped.agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    qs = quantile_columns(df, value, [0.25, 0.5, 0.75], ["q25", "q50", "q75"], by)
    out = moments.join(qs, by, "left") if by else _attach_single(moments, qs)
    return out.select(*by, *SUMMARY_COLUMNS)


def _attach_single(moments: DataFrame, qs: DataFrame) -> DataFrame:
    """Attach the one-row quantile result (or NULLs) to the one-row moments."""
    q = qs.agg(F.first("q25").alias("q25"), F.first("q50").alias("q50"), F.first("q75").alias("q75"))
    return moments.withColumns({
        "q25": q.select("q25").scalar(), "q50": q.select("q50").scalar(),
        "q75": q.select("q75").scalar()})


def summarize_columns(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                      name: str = "column_name") -> DataFrame:
    """``summarize`` of several columns at once, through one long-form table."""
    long = long_form(df, cols, ids=by, name=name, value="value")
    return summarize(long, "value", [*by, name]).select(name, *by, *SUMMARY_COLUMNS)


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per distinct non-NULL value of each column, largest first in a column."""
    long = long_form(df, cols, cast="string").where(F.col("value").isNotNull())
    return (long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy("column_name", F.desc("row_count"), "value"))


def value_shares(df: DataFrame, col: str) -> DataFrame:
    """Row count and share of each non-NULL value among non-NULL rows."""
    counts = (df.where(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count(F.lit(1)).alias("row_count")))
    return counts.withColumn("share", ratio(F.col("row_count"),
                                            F.sum("row_count").over(Window.partitionBy())))


def crosstab(df: DataFrame, a: str, b: str, count_name: str = "row_count") -> DataFrame:
    """Counts for every pair of an ``a`` level and a ``b`` level, empty pairs as 0.

    Only rows where both are non-NULL take part, and levels are compared exactly.
    The pairs that occur are counted first; each ``a`` level then gets a row for
    every ``b`` level (few, by nature of a categorical column).
    """
    cells = (df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
             .groupBy(a, b).agg(F.count(F.lit(1)).alias("_n")))
    levels = cells.agg(F.collect_set(b).alias("_levels")).scalar()
    rows = cells.groupBy(a).agg(F.map_from_entries(F.collect_list(F.struct(b, "_n"))).alias("_counts"))
    return (rows.select(a, "_counts", F.explode(levels).alias(b))
            .select(a, b, F.coalesce(F.try_element_at("_counts", F.col(b)), F.lit(0)).alias(count_name)))
