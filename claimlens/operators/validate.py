"""Validity flags, repeated-key detection and one-row-per-key selection.

Repeated keys are found with a hash aggregate on the key (partial counts are
combined map-side, so a key holding a large share of the rows costs one row
per map task) and joined back with a left anti / left join, which adaptive
execution broadcasts when the repeated-key set is small and splits when a key
is skewed.  A window partitioned by the key would instead put every row of a
hot key into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.scalar import flag


def validity_rules() -> dict[str, Column]:
    """Validity rules of the portfolio reports: flag name -> condition for a valid row."""
    return {
        "is_valid_duration": F.col("insurance_duration") >= 0,
        "is_valid_previous_claims": F.col("previous_claims") >= 0,
        "is_valid_premium_amount": F.col("premium_amount") > 0,
    }


def validity_flags(df: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Append one 0/1 flag per rule; a NULL comparison gives 0."""
    rules = validity_rules() if rules is None else rules
    return df.withColumns({name: flag(cond) for name, cond in rules.items()})


def repeated_keys(df: DataFrame, key: str | Sequence[str] = "id") -> DataFrame:
    """Keys that occur on more than one row, with their row count as ``copies``."""
    keys = [key] if isinstance(key, str) else list(key)
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def duplicate_flag(df: DataFrame, key: str = "id", name: str = "is_id_redundant") -> DataFrame:
    """Append ``name`` = 1 on every row whose key occurs more than once, else 0.

    Decided over all rows of ``df``, before any filter.
    """
    dups = repeated_keys(df, key).select(key, F.lit(1).alias(name))
    return (df.join(dups, on=key, how="left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(0))))


def drop_repeated_keys(df: DataFrame, keys_source: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``df`` whose key is not repeated in ``keys_source``."""
    return df.join(repeated_keys(keys_source, key).select(key), on=key, how="left_anti")


def first_per_key(df: DataFrame, key: str = "id", order_by: Sequence[Column] | None = None) -> DataFrame:
    """Keep one whole row per key: the first by ``order_by``, or any row.

    Without an order the aggregate keeps an arbitrary row of each key and is
    skew-safe (partial aggregation).  With an order, the row that is least
    by ``order_by`` is chosen by ``min_by`` over a struct of the whole row,
    which is also partially aggregated.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    if order_by:
        ordering = F.struct(*order_by)
        picked = df.groupBy(key).agg(F.min_by(row, ordering).alias("_row"))
    else:
        picked = df.groupBy(key).agg(F.any_value(row).alias("_row"))
    return picked.select("_row.*")


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[Column]) -> DataFrame:
    """Keep the row that is greatest by ``order_by`` for each key."""
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.groupBy(key).agg(F.max_by(row, F.struct(*order_by)).alias("_row")).select("_row.*")


def row_number_first(df: DataFrame, key: str, order_by: Sequence[Column]) -> DataFrame:
    """Window form of ``first_per_key`` (for comparison and small inputs)."""
    w = Window.partitionBy(key).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
