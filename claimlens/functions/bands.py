"""Banding and labelling expressions: claim bands, tenure bands, income bands."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def claim_band(claims: Column) -> Column:
    """'0', '1', '2' or '3+' claims; NULL or negative is 'invalid_claim'."""
    return (F.when(claims.isNull() | (claims < 0), F.lit("invalid_claim"))
            .when(claims == 0, F.lit("0"))
            .when(claims == 1, F.lit("1"))
            .when(claims == 2, F.lit("2"))
            .otherwise(F.lit("3+")))


def tenure_band(duration: Column) -> Column:
    """Tenure band of the stored duration.

    0 to 1 inclusive is '0-1'; exactly 2 or 3 is '2-3'; exactly 4 or 5 is
    '4-5'; above 5 is '6+'.  Anything else, including gaps such as 1.5 and
    2.5, NULL and negatives, is 'invalid_duration'.
    """
    return (F.when(duration.between(0, 1), F.lit("0-1"))
            .when(duration.isin(2, 3), F.lit("2-3"))
            .when(duration.isin(4, 5), F.lit("4-5"))
            .when(duration > 5, F.lit("6+"))
            .otherwise(F.lit("invalid_duration")))


# Income thresholds that stand in for a missing occupation: income up to the
# first cut is Unemployed, up to the second Self-Employed, above it Employed.
OCCUPATION_INCOME_CUTS = (8071.0, 44127.0)
OCCUPATION_LABELS = ("Unemployed", "Self-Employed", "Employed")


def threshold_label(value: Column, cuts: Sequence[float] = OCCUPATION_INCOME_CUTS,
                    labels: Sequence[str] = OCCUPATION_LABELS,
                    if_null: str | None = None) -> Column:
    """Label of the first cut the value is at or below; above all cuts the last label.

    ``if_null`` is the label of a NULL value (by default the first label).
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("need one more label than cuts")
    null_label = labels[0] if if_null is None else if_null
    expr = F.when(value.isNull(), F.lit(null_label))
    for cut, label in zip(cuts, labels[:-1]):
        expr = expr.when(value <= F.lit(float(cut)), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


# Right-closed income bands used to fit credit-score medians.
INCOME_BAND_EDGES = (0.0, 10000.0, 30000.0, 60000.0, 100000.0, math.inf)


def interval_labels(edges: Sequence[float]) -> list[str]:
    """'(lo, hi]' text for each right-closed band; an infinite top is '(lo, inf)'."""
    def fmt(x: float) -> str:
        return "inf" if math.isinf(x) else (str(int(x)) if float(x).is_integer() else str(x))
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        close = ")" if math.isinf(hi) else "]"
        out.append(f"({fmt(lo)}, {fmt(hi)}{close}")
    return out


def cut_index(value: Column, edges: Sequence[float] = INCOME_BAND_EDGES) -> Column:
    """Index of the right-closed band (edges[i], edges[i+1]] holding the value.

    Values at or below the first edge, above the last edge, or NULL get NULL.
    """
    expr = None
    for i, hi in enumerate(edges[1:]):
        cond = value <= F.lit(float(hi)) if not math.isinf(hi) else value.isNotNull()
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.when(value > F.lit(float(edges[0])), expr)


def cut_label(value: Column, edges: Sequence[float] = INCOME_BAND_EDGES,
              labels: Sequence[str] | None = None) -> Column:
    """Band label of ``cut_index``; interval text unless labels are given."""
    names = list(labels) if labels is not None else interval_labels(edges)
    idx = cut_index(value, edges)
    expr = None
    for i, name in enumerate(names):
        expr = F.when(idx == i, F.lit(name)) if expr is None else expr.when(idx == i, F.lit(name))
    return expr


# Dependents assumed for a missing count, by age: at most 20, 21 to 30, above 30.
def dependents_from_age(age: Column) -> Column:
    return (F.when(age <= 20, F.lit(0))
            .when(age <= 30, F.lit(2))
            .when(age > 30, F.lit(3)))
