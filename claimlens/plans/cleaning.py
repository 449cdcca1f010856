"""The cleaning recipe that turns the typed policy table into the modelling table.

Thirteen steps run in a fixed order, and every fitted statistic is taken from
the rows that remain at its step:

 1. drop rows missing occupation, claims, credit score and dependents all at once
 2. drop rows missing both age and marital status
 3. drop rows missing any of age, marital status, vehicle age
 4. fill occupation from income thresholds
 5. drop rows missing income, credit score, health score and feedback all at once
 6. fill income with its occupation's quantile
 7. drop rows missing occupation and income together; drop the text 'nan' occupation
 8. fill dependents from age; fill health score with the mean
 9. parse the start date to UTC and keep its time of day
10. fill claims with the median; fill credit score with its income band's median
11. drop rows missing feedback and credit score together
12. fill feedback by draws from its shares; fill a missing duration with 5 years
13. trim premium outliers beyond the 1.0 IQR fences

Statistics whose rows are the same are fitted together: the recipe reads the
table three times, before steps 6, 8 and 12.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.bands import cut_index
from claimlens.functions.convert import time_of_day
from claimlens.operators import impute, profile
from claimlens.operators.quantiles import fit_together
from claimlens.operators.relational import drop_all_null, drop_any_null, drop_sentinel

Step = tuple[str, Callable[[DataFrame], DataFrame]]


def start_time_category(df: DataFrame, col: str = "policy_start_date") -> DataFrame:
    """Replace the start instant by its UTC time of day, a text category."""
    return df.withColumn(col, time_of_day(F.col(col)))


def _fit_incomes(df: DataFrame) -> dict:
    """Income quantile of each occupation."""
    probs = impute.INCOME_FILL_PROBS
    rows = df.where(F.col("occupation").isin(list(probs)))
    found = fit_together(rows, {"income": (F.col("annual_income"), F.col("occupation"))}, sorted(set(probs.values())))
    return {"incomes": {name: group.quantiles[probs[name]] for name, group in found["income"].items()}}


def _fit_scores(df: DataFrame) -> dict:
    """Mean health score, median claims, and median credit score of each income band."""
    everyone = F.lit("all")
    band = cut_index(F.col("annual_income"))
    found = fit_together(df, {
        "health": (F.col("health_score"), everyone), "claims": (F.col("previous_claims"), everyone),
        "credit": (F.when(band.isNotNull(), F.col("credit_score")), band)}, [0.5])
    health, claims = found["health"].get("all"), found["claims"].get("all")
    return {"health": health and health.mean, "claims": claims and claims.quantiles[0.5],
            "credit": {int(group): fitted.quantiles[0.5] for group, fitted in found["credit"].items()}}


def _fit_feedback_and_premium(df: DataFrame) -> dict:
    """Rows of each feedback level, and the premium's quartiles."""
    level = F.col("customer_feedback")
    found = fit_together(df, {"feedback": (F.when(level.isNotNull(), F.lit(0.0)), level),
                              "premium": (F.col("premium_amount"), F.lit("all"))}, [0.25, 0.75])
    premium = found["premium"].get("all")
    return {"feedback": {group: fitted.n for group, fitted in found["feedback"].items()},
            "quartiles": premium and (premium.quantiles[0.25], premium.quantiles[0.75])}


# What is fitted right before a step, for that step and later ones.
FITS = {"fill_income_by_occupation_quantile": _fit_incomes, "fill_dependents_and_health_score": _fit_scores,
        "fill_feedback_and_duration": _fit_feedback_and_premium}


def cleaning_steps(fitted: dict, seed: int = 42, duration_fill: float = 5.0, iqr_k: float = 1.0) -> list[Step]:
    """The recipe as named steps, each a function of the current rows and of what ``fitted`` holds by then."""
    return [
        ("drop_sparse_rows", lambda d: drop_all_null(
            d, ["occupation", "previous_claims", "credit_score", "number_of_dependents"])),
        ("drop_missing_age_and_marital_status", lambda d: drop_all_null(d, ["age", "marital_status"])),
        ("drop_incomplete_demographics", lambda d: drop_any_null(
            d, ["age", "marital_status", "vehicle_age"])),
        ("fill_occupation_from_income", impute.impute_from_thresholds),
        ("drop_missing_income_credit_health_feedback", lambda d: drop_all_null(
            d, ["annual_income", "credit_score", "health_score", "customer_feedback"])),
        ("fill_income_by_occupation_quantile", lambda d: impute.impute_group_quantile(d, fitted=fitted["incomes"])),
        ("drop_missing_occupation_and_income_and_text_nan", lambda d: drop_sentinel(
            drop_all_null(d, ["occupation", "annual_income"]), "occupation", "nan")),
        ("fill_dependents_and_health_score", lambda d: impute.impute_mean(
            impute.impute_by_rules(d), "health_score", fitted["health"])),
        ("start_time_of_day", start_time_category),
        ("fill_claims_and_credit_score", lambda d: impute.impute_binned_median(
            impute.impute_median(d, "previous_claims", fitted["claims"]), fitted=fitted["credit"])),
        ("drop_missing_feedback_and_credit_score", lambda d: drop_all_null(
            d, ["customer_feedback", "credit_score"])),
        ("fill_feedback_and_duration", lambda d: impute.fill_constant(
            impute.impute_from_distribution(d, "customer_feedback", seed, fitted["feedback"]),
            "insurance_duration", duration_fill)),
        ("trim_premium_outliers", lambda d: impute.iqr_trim(d, "premium_amount", iqr_k, fitted["quartiles"])),
    ]


def clean_policies(df: DataFrame, seed: int = 42, audit: bool = False):
    """Run the recipe.  With ``audit``, also return the frame after each step."""
    frames = [("input", df)]
    current, fitted = df, {}
    for name, step in cleaning_steps(fitted, seed):
        if name in FITS:
            fitted.update(FITS[name](current))
        current = step(current)
        frames.append((name, current))
    return (current, frames) if audit else current


def null_audit_trail(frames: list[tuple[str, DataFrame]]) -> DataFrame:
    """Null audit of every stage, stacked: step number, step name, column, percent."""
    out = None
    for i, (name, frame) in enumerate(frames):
        one = profile.null_percent(frame).select(
            F.lit(i).alias("step"), F.lit(name).alias("step_name"), "column_name", "null_percent")
        out = one if out is None else out.unionByName(one)
    return out


def row_loss(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Rows before and after, and the percent lost: 100 - 100 * kept / original."""
    n_raw = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    n_clean = cleaned.agg(F.count(F.lit(1)).alias("cleaned_rows"))
    both = n_raw.select("raw_rows", n_clean.scalar().alias("cleaned_rows"))
    return both.select(
        "raw_rows", "cleaned_rows",
        (F.col("raw_rows") - F.col("cleaned_rows")).alias("rows_lost"),
        (F.lit(100.0) - F.try_divide(F.col("cleaned_rows") * 100.0, F.col("raw_rows")))
        .alias("row_loss_pct"))


def as_report_input(cleaned: DataFrame) -> DataFrame:
    """The cleaned table in the types the portfolio reports read.

    Claims become whole numbers again (a median fill may leave .5, rounded
    half away from zero) and amounts are rounded to whole units, as the typed
    table's bulk load stores them.
    """
    return cleaned.withColumns({
        "previous_claims": F.round(F.col("previous_claims"), 0).cast("int"),
        "premium_amount": F.round(F.col("premium_amount"), 0).cast("double"),
        "insurance_duration": F.round(F.col("insurance_duration"), 0).cast("double"),
    })
