"""Exact-size random samples and splits without a global sort.

Every row gets a uniform score from a seeded hash of its place in the table's
files, or of its values where the place is not known.  Taking the
k rows with the smallest scores is a sample of exactly k rows, uniform
without replacement.  Instead of ordering all rows (``orderBy().limit()``
ends in one task), one aggregate counts rows below a few candidate score
bounds around each cut k/N; rows clearly below or above a bound are assigned
directly, and only the rows inside the narrow band around each cut (a few
standard deviations of a binomial count, about sqrt(N) rows) are ranked
exactly, per band.  The same seed gives the same rows, also after an
executor loss, because the score is a function of the row alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.operators.impute import ROW_ID, row_uniform


def _bands(cuts: Sequence[int], total: int, width: float) -> list[tuple[float, float]]:
    out = []
    for c in cuts:
        p = c / total
        d = (width * math.sqrt(max(total * p * (1 - p), 1.0)) + 2) / total
        out.append((max(0.0, p - d), min(1.0, p + d) if p + d < 1 else 1.0 + 1e-9))
    merged: list[list[float]] = []
    for lo, hi in sorted(out):
        if merged and lo <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], hi)
        else:
            merged.append([lo, hi])
    return [(lo, hi) for lo, hi in merged]


def rank_parts(df: DataFrame, cuts: Sequence[int], seed: int, total: int | None = None,
               part: str = "_part", keep_id: bool = False) -> DataFrame:
    """Append ``part``: rows ranked by seeded score; part i holds ranks [cuts[i-1], cuts[i]).

    ``cuts`` are increasing rank positions between 0 and the row count.  If ``df``
    has the column ``ROW_ID``, scores come from it, so copies of a row are drawn
    independently; it is dropped unless ``keep_id`` is set.
    """
    if ROW_ID in df.columns and not keep_id:
        return rank_parts(df, cuts, seed, total, part, True).drop(ROW_ID)
    cols = [ROW_ID] if ROW_ID in df.columns else df.columns
    scored = df.withColumn("_u", row_uniform(seed, cols))
    n = scored.count() if total is None else total
    inner = [c for c in cuts if 0 < c < n]
    if not inner:
        first = sum(1 for c in cuts if c <= 0)
        return scored.withColumn(part, F.lit(first)).drop("_u")
    width = 6.0
    while True:
        bands = _bands(inner, n, width)
        aggs = []
        for j, (lo, hi) in enumerate(bands):
            aggs += [F.count_if(F.col("_u") < F.lit(lo)).alias(f"lo{j}"),
                     F.count_if(F.col("_u") < F.lit(hi)).alias(f"hi{j}")]
        counts = scored.agg(*aggs).first()
        below = [(counts[f"lo{j}"], counts[f"hi{j}"]) for j in range(len(bands))]
        ok = True
        for c in inner:
            if not any(b_lo <= c <= b_hi and lo <= c / n <= hi
                       for (b_lo, b_hi), (lo, hi) in zip(below, bands)):
                ok = False
        if ok:
            break
        width *= 4
    u = F.col("_u")
    in_band = None
    band_id: Column | None = None
    for j, (lo, hi) in enumerate(bands):
        cond = (u >= F.lit(lo)) & (u < F.lit(hi))
        in_band = cond if in_band is None else (in_band | cond)
        band_id = F.when(cond, F.lit(j)) if band_id is None else band_id.when(cond, F.lit(j))
    # Rows outside every band: count the cuts whose band lies entirely below the row.
    side = F.lit(0)
    for c in inner:
        j = next(i for i, ((b_lo, b_hi), (lo, hi)) in enumerate(zip(below, bands))
                 if b_lo <= c <= b_hi and lo <= c / n <= hi)
        side = side + F.when(u >= F.lit(bands[j][1]), F.lit(1)).otherwise(F.lit(0))
    offset = sum(1 for c in cuts if c <= 0)
    outside = scored.where(~in_band).withColumn(part, side + F.lit(offset))
    # Rows inside a band: exact rank = rows below the band + position within it.
    border = scored.where(in_band).withColumn("_band", band_id)
    w = Window.partitionBy("_band").orderBy("_u", *cols)
    base = F.element_at(F.array(*[F.lit(b_lo) for b_lo, _ in below]), F.col("_band") + 1)
    rank = base + F.row_number().over(w) - 1
    cut_arr = F.array(*[F.lit(c) for c in inner])
    border = border.withColumn(
        part, F.size(F.filter(cut_arr, lambda c: c <= rank)) + F.lit(offset)).drop("_band")
    return outside.unionByName(border).drop("_u")


def sample_exact(df: DataFrame, n: int, seed: int = 101, keep_id: bool = False, total: int | None = None) -> DataFrame:
    """Exactly ``n`` whole rows, uniform without replacement; fewer rows is an error.

    ``total`` is the number of rows in ``df``, if known.
    """
    total = df.count() if total is None else total
    if total < n:
        raise ValueError(f"cannot sample {n} rows from {total}")
    return rank_parts(df, [n], seed, total, keep_id=keep_id).where("_part = 0").drop("_part")


SPLIT_NAMES = ("train", "validation", "test")


def split_three_way(df: DataFrame, seed: int = 42, held_out: float = 0.4) -> DataFrame:
    """Label rows train / validation / test: ceil(0.4 N) held out, ceil(half) of them test."""
    total = df.count()
    m = math.ceil(held_out * total)
    test = math.ceil(0.5 * m)
    train = total - m
    parted = rank_parts(df, [train, train + (m - test)], seed, total)
    names = F.array(*[F.lit(s) for s in SPLIT_NAMES])
    return parted.withColumn("split", F.element_at(names, F.col("_part") + 1)).drop("_part")

