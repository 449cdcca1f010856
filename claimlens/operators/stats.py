"""Correlation and chi-squared independence tests.

Pearson r uses the ``regr_*`` aggregates, which take only rows where both
sides are present and give a zero spread for a constant side, so r is NULL
there instead of an error.  Many pairs are computed in one aggregate.

The chi-squared statistic needs only the non-empty cells and the margins:
without continuity correction it is ``sum(O^2 / E) - n``; with Yates'
correction (one degree of freedom, hence a 2 x 2 table) the empty cells are
added back from the two row and two column margins.  No level pairs are
generated from the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.operators.profile import long_form


def pearson(y: Column, x: Column) -> Column:
    """Pearson correlation over rows where both are non-NULL; NULL if either is constant."""
    sxy = F.regr_sxy(y, x)
    return F.try_divide(sxy, F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def _r_and_n(y: Column, x: Column, tag: str) -> list[Column]:
    return [pearson(y, x).alias(f"r_{tag}"), F.regr_count(y, x).alias(f"n_{tag}")]


def correlate_with(df: DataFrame, target: str | Column, cols: Sequence[str | Column],
                   names: Sequence[str] | None = None) -> DataFrame:
    """r and pair count of every column against one target, one row per column."""
    t = F.col(target) if isinstance(target, str) else target
    cols = [F.col(c) if isinstance(c, str) else c for c in cols]
    names = list(names) if names is not None else [str(i) for i in range(len(cols))]
    aggs = []
    for i, c in enumerate(cols):
        aggs += _r_and_n(t.cast("double"), c.cast("double"), str(i))
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(n).alias("column_name"), F.col(f"r_{i}").alias("r"),
                     F.col(f"n_{i}").alias("n_pairs")) for i, n in enumerate(names)]
    return one.select(F.inline(F.array(*rows)))


def correlation_table(df: DataFrame, targets: dict[str, Column],
                      features: dict[str, Column]) -> DataFrame:
    """r and pair count for every (target, feature) pair, in one aggregate."""
    aggs, rows = [], []
    for ti, (tname, t) in enumerate(targets.items()):
        for fi, (fname, f) in enumerate(features.items()):
            tag = f"{ti}_{fi}"
            aggs += _r_and_n(t.cast("double"), f.cast("double"), tag)
            rows.append(F.struct(F.lit(tname).alias("target"), F.lit(fname).alias("column_name"),
                                 F.col(f"r_{tag}").alias("r"), F.col(f"n_{tag}").alias("n_pairs")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


class _CoMoments:
    """Counts, means, squared and joint deviations of all column pairs over rows that have both.

    Entry (i, j) of ``mean`` and ``square`` is about column i in the rows where
    column j is present.  States of different rows add up exactly as if they
    had been one.
    """

    def __init__(self, parts: np.ndarray):
        self.n, self.mean, self.square, self.joint, self.bad = parts

    @classmethod
    def of_rows(cls, values: np.ndarray, present: np.ndarray) -> _CoMoments:
        # Deviations are taken from a value of the column, so those of a constant are exactly zero.
        finite = present & np.isfinite(values)
        centre = values[finite.argmax(0), np.arange(values.shape[1])]
        centre = np.where(finite.any(0), centre, 0.0)
        x, here = np.where(finite, values - centre, 0.0), present.astype(float)
        n = here.T @ here
        some = np.maximum(n, 1)
        sums, wild = x.T @ here, (present & ~finite).astype(float).T @ here
        return cls(np.stack((n, centre[:, None] + sums / some, np.square(x).T @ here - sums ** 2 / some,
                             x.T @ x - sums * sums.T / some, wild + wild.T)))

    def add(self, other: _CoMoments) -> _CoMoments:
        n = self.n + other.n
        share = other.n / np.maximum(n, 1)
        apart = np.where((self.n > 0) & (other.n > 0), other.mean - self.mean, 0.0)
        mean = np.where(self.n > 0, self.mean + apart * share, other.mean)
        return _CoMoments(np.stack((n, mean, self.square + other.square + apart ** 2 * self.n * share,
                                    self.joint + other.joint + apart * apart.T * self.n * share, self.bad + other.bad)))

    def packed(self) -> bytes:
        return np.stack((self.n, self.mean, self.square, self.joint, self.bad)).tobytes()

    def correlations(self) -> np.ndarray:
        """r of each pair: NaN where a value was not finite, None where a side is constant."""
        spread = np.sqrt(np.maximum(self.square * self.square.T, 0))
        r = np.where(spread > 0, self.joint / np.where(spread > 0, spread, 1), None)
        return np.where(self.bad > 0, np.nan, r)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """r for every ordered pair of columns, diagonal included, pairwise complete.

    Each task reduces its rows to a few matrices, as large as the result; only
    these are merged.
    """
    cols = list(cols)
    shape = (5, len(cols), len(cols))

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            if batch.num_rows:
                values = np.stack([c.fill_null(0.0).to_numpy(zero_copy_only=False) for c in batch.columns], 1)
                present = np.stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns], 1)
                new = _CoMoments.of_rows(values, present)
                state = new if state is None else state.add(new)
        yield pa.RecordBatch.from_arrays([pa.array([state.packed()] if state else [], pa.binary())], ["state"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _CoMoments(np.zeros(shape))
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                state = state.add(_CoMoments(np.frombuffer(packed).reshape(shape)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(cols, len(cols))), pa.array(cols * len(cols)),
             pa.array(state.correlations().ravel().tolist(), pa.float64())], ["col_a", "col_b", "r"])

    states = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).mapInArrow(reduce_rows, "state binary")
    return states.repartition(1).mapInArrow(merge, "col_a string, col_b string, r double")


# ---------------------------------------------------------------------------
# Chi-squared upper tail: Q(dof/2, x/2), the regularized upper incomplete gamma.

def _gamma_q(a: float, x: float) -> float:
    if x <= 0:
        return 1.0
    if x < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(10000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        p = total * math.exp(-x + a * math.log(x) - math.lgamma(a))
        return max(0.0, 1.0 - p)
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_upper_tail(statistic: float, dof: int) -> float:
    """P(X >= statistic) for X chi-squared with ``dof`` degrees of freedom."""
    if dof <= 0:
        return 1.0
    return _gamma_q(dof / 2.0, statistic / 2.0)


def _with_p_values(batches):
    """Append the upper-tail p-value to batches of (..., chi2, dof) rows."""
    for pdf in batches:
        pdf["p_value"] = [
            None if pd.isna(s) or pd.isna(d) else chi2_upper_tail(float(s), int(d))
            for s, d in zip(pdf["chi2"], pdf["dof"])]
        yield pdf


def add_p_values(tests: DataFrame) -> DataFrame:
    """p-values for test rows holding ``chi2`` and ``dof`` (one row per test, few rows)."""
    schema = T.StructType(tests.schema.fields + [T.StructField("p_value", T.DoubleType(), True)])
    return tests.mapInPandas(_with_p_values, schema)


def _yates_term(o: Column, e: Column) -> Column:
    d = F.greatest(F.abs(o - e) - F.lit(0.5), F.lit(0.0))
    return d * d / e


def _empty_yates(e: Column) -> Column:
    d = F.greatest(e - F.lit(0.5), F.lit(0.0))
    return d * d / e


def chi_square_tests(cells: DataFrame, key: Sequence[str], a: str, b: str,
                     observed: str = "observed") -> DataFrame:
    """Chi-squared test per ``key`` from non-empty cell counts (key, a, b, observed).

    Returns ``*key, chi2, p_value, dof, n``.
    """
    key = list(key)
    single = not key
    if single:
        cells = cells.withColumn("_key", F.lit(0))
        key = ["_key"]
    gk = Window.partitionBy(*key)
    rows = cells.groupBy(*key, a).agg(F.sum(observed).alias("_r"))
    cols = cells.groupBy(*key, b).agg(F.sum(observed).alias("_c"))
    joined = (cells.join(rows, [*key, a]).join(cols, [*key, b])
              .withColumn("_n", F.sum(observed).over(gk)))
    e = F.col("_r") * F.col("_c") / F.col("_n")
    o = F.col(observed).cast("double")
    joined = joined.withColumns({"_e": e})
    per_cell = joined.groupBy(*key).agg(
        F.first("_n").alias("n"),
        F.sum(o * o / F.col("_e")).alias("_sum_o2e"),
        F.sum(_yates_term(o, F.col("_e")) - _empty_yates(F.col("_e"))).alias("_yates_nonempty"))
    row_m = rows.groupBy(*key).agg(F.collect_list(F.col("_r").cast("double")).alias("_rm"))
    col_m = cols.groupBy(*key).agg(F.collect_list(F.col("_c").cast("double")).alias("_cm"))
    both = per_cell.join(row_m, key).join(col_m, key)
    dof = ((F.size("_rm") - 1) * (F.size("_cm") - 1)).cast("int")
    n = F.col("n").cast("double")
    all_empty_terms = F.aggregate(
        "_rm", F.lit(0.0),
        lambda acc, ri: acc + F.aggregate(
            "_cm", F.lit(0.0), lambda acc2, cj: acc2 + _empty_yates(ri * cj / n)))
    chi2 = (F.when(dof == 0, F.lit(0.0))
            .when(dof == 1, F.col("_yates_nonempty") + all_empty_terms)
            .otherwise(F.greatest(F.col("_sum_o2e") - n, F.lit(0.0))))
    out = both.select(*key, chi2.alias("chi2"), dof.alias("dof"), F.col("n").cast("bigint").alias("n"))
    out = add_p_values(out)
    shown = [] if single else key
    return out.select(*shown, "chi2", "p_value", "dof", "n")


def chi_square_screen(df: DataFrame, features: Sequence[str], target: str | Column,
                      target_name: str = "_t") -> DataFrame:
    """Chi-squared test of each feature column against the target, one row per feature.

    A feature that never occurs together with the target has no table: its
    statistic, p-value and degrees of freedom are 0, 1 and 0, as for one level.
    """
    t = F.col(target) if isinstance(target, str) else target
    base = df.select(*[F.col(c).cast("string").alias(c) for c in features],
                     t.cast("string").alias(target_name))
    long = long_form(base, features, ids=[target_name], name="feature", value="level", cast=None)
    cells = (long.where(F.col("level").isNotNull() & F.col(target_name).isNotNull())
             .groupBy("feature", "level", target_name)
             .agg(F.count(F.lit(1)).alias("observed")))
    tests = chi_square_tests(cells, ["feature"], "level", target_name)
    names = df.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    return names.join(tests, "feature", "left").fillna({"chi2": 0.0, "p_value": 1.0, "dof": 0, "n": 0})


def chi_square_cells(df: DataFrame, a: str, b: str) -> DataFrame:
    """Full table of a two-column test: observed and expected per cell, with the test."""
    from claimlens.operators.profile import crosstab
    cells = crosstab(df, a, b, "observed")
    test = chi_square_tests(cells.where(F.col("observed") > 0), [], a, b)
    whole = Window.partitionBy()
    with_e = cells.withColumns({
        "_r": F.sum("observed").over(Window.partitionBy(a)),
        "_c": F.sum("observed").over(Window.partitionBy(b)),
        "_n": F.sum("observed").over(whole)})
    with_e = with_e.withColumn("expected", F.col("_r") * F.col("_c") / F.col("_n"))
    t = test.select("chi2", "p_value", "dof")
    return with_e.select(a, b, "observed", "expected",
                         t.select("chi2").scalar().alias("chi2"),
                         t.select("p_value").scalar().alias("p_value"),
                         t.select("dof").scalar().alias("dof"))
