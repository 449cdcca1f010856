"""Relational building blocks: projection, column selection by type, row filters
on missing values and placeholders, lookups, anti joins and stacking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project(df: DataFrame, cols: Sequence[str], aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Select columns, renaming those named in ``aliases``."""
    aliases = aliases or {}
    return df.select(*[F.col(c).alias(aliases.get(c, c)) for c in cols])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*cols)


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Keep the numeric (``'number'``) or the text (``'text'``) columns."""
    want = T.NumericType if kind == "number" else T.StringType
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, want)])


def all_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])


def rows_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every given column is NULL."""
    return df.where(all_null(cols))


def drop_all_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where every given column is NULL; others stay unchanged."""
    return df.where(~all_null(cols))


def drop_any_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any given column is NULL."""
    return df.dropna(how="any", subset=list(cols))


def drop_sentinel(df: DataFrame, col: str, value: str = "nan") -> DataFrame:
    """Drop rows whose column is exactly the placeholder text; NULLs stay."""
    return df.where(~F.col(col).eqNullSafe(F.lit(value)))


def lookup_rows(df: DataFrame, key: str, value) -> DataFrame:
    """Every row with the given key value (pushed down to the scan)."""
    return df.where(F.col(key) == F.lit(value))


def exclude_rows(df: DataFrame, other: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Rows of ``df`` without a match in ``other`` (left anti join)."""
    return df.join(other, on=on, how="left_anti")


def exclude_equal_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Rows of ``df`` equal (NULL equal to NULL) to no row of ``other``."""
    cond = [df[c].eqNullSafe(other[c]) for c in df.columns]
    return df.join(other.select(*df.columns), on=cond, how="left_anti")


def union_all(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), others, df)


def list_columns(df: DataFrame) -> DataFrame:
    """Position, name and SQL type of each column, as a small DataFrame."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def row_count(df: DataFrame, name: str = "total_record") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def concat_text(*cols: str | Column, sep: str | None = None) -> Column:
    """Concatenate text columns (NULL if any is NULL without a separator)."""
    cs = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.concat(*cs) if sep is None else F.concat_ws(sep, *cs)


def register_views(frames: Mapping[str, DataFrame]) -> None:
    """Name intermediate relations so later SQL can build on them."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
