"""Feature encoders fitted on one table and applied to another.

Levels of a text column are gathered with one aggregate of ``collect_set``
per column (categorical columns have few levels) and applied as literal
lookups, so applying an encoder needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.convert import time_of_day


def fit_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Distinct non-NULL values of each column, sorted by code point."""
    row = df.agg(*[F.collect_set(c).alias(c) for c in cols]).first()
    return {c: sorted(row[c] or []) for c in cols}


def level_index(value: Column, levels: Sequence[str]) -> Column:
    """Position of the value among the levels from 0; NULL when NULL or unseen."""
    if not levels:
        return F.lit(None).cast("int")
    pairs = []
    for i, lv in enumerate(levels):
        pairs += [F.lit(lv), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), value).cast("int")


def one_hot_long(df: DataFrame, key: str, levels: dict[str, list[str]]) -> DataFrame:
    """One row per key and column: the level index (all-zero vector when NULL) and level count."""
    rows = [F.struct(F.lit(c).alias("column_name"), level_index(F.col(c), lv).alias("level_index"),
                     F.lit(len(lv)).alias("n_levels")) for c, lv in levels.items()]
    return df.select(key, F.inline(F.array(*rows)))


class UnseenLevelError(ValueError):
    """A value to encode does not occur among the fitted levels."""


def ordinal_codes(df: DataFrame, key: str, levels: dict[str, list[str]],
                  check: bool = True) -> DataFrame:
    """Alphabetical codes of each column; NULL stays NULL; an unseen value is an error."""
    coded = df.select(key, *[F.col(c).alias(f"_raw_{c}") for c in levels],
                      *[level_index(F.col(c), lv).alias(c) for c, lv in levels.items()])
    if check:
        found = coded.agg(*[F.collect_set(F.when(F.col(c).isNull(), F.col(f"_raw_{c}"))).alias(c)
                            for c in levels]).first()
        unseen = [(c, value) for c in levels for value in sorted(found[c])]
        if unseen:
            shown = ", ".join(f"{c}={v!r}" for c, v in unseen)
            raise UnseenLevelError(f"values absent from the fitted levels: {shown}")
    return coded.select(key, *levels.keys())


def fit_standardizer(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column's non-NULL values."""
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"m_{c}"), F.stddev_pop(v).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standardized(value: Column, mean: float | None, std: float | None) -> Column:
    """(x - mean) / std, or x - mean when std is 0; NULL stays NULL."""
    if mean is None:
        return F.lit(None).cast("double")
    centred = value.cast("double") - F.lit(float(mean))
    if not std:
        return centred
    return centred / F.lit(float(std))


def start_time(df: DataFrame, col: str = "policy_start_date", name: str = "start_time") -> DataFrame:
    """Add the UTC time of day of the start instant as a text category."""
    return df.withColumn(name, time_of_day(F.col(col)))
