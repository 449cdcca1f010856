"""Premium models: feature encoding, tree ensembles, metrics.

A fitted premium model is one ``PipelineModel``:

1. the start instant becomes its UTC time of day (a text category);
2. ordinal text columns get alphabetical codes, used by the trees as ordered
   numbers; NULL and unseen values get one above the highest;
3. numeric columns are standardized with the training rows' mean and
   population deviation (literals in a ``SQLTransformer``); a missing value
   counts as the mean;
4. nominal columns get one indicator per level; an unseen level has none;
5. a ``VectorAssembler`` and the trees;
6. ``predicted_premium``: the prediction, or NULL where an ordinal value is
   unseen or a number is missing.

Encoders and statistics are fitted on the training rows only.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.convert import MICROS_PER_DAY
from claimlens.operators.boosting import BoostingSpec, bin_limits, fit_boosted_trees, fit_forest
from claimlens.operators.features import fit_levels, fit_standardizer
from claimlens.schema import NOMINAL_FEATURES, NUMERIC_FEATURES, ORDINAL_FEATURES, TARGET
from claimlens.session import ensure_checkpoint_dir

PREDICTION = "predicted_premium"
LEAST_LEVEL_ROWS = 20


@dataclass(frozen=True)
class FeatureRoles:
    numeric: tuple[str, ...] = tuple(NUMERIC_FEATURES)
    ordinal: tuple[str, ...] = tuple(ORDINAL_FEATURES)
    nominal: tuple[str, ...] = tuple(NOMINAL_FEATURES)
    target: str = TARGET
    # The nominal column holding an instant, encoded by its time of day.
    instant: str = "policy_start_date"


def model_specs(scale: float = 1.0) -> dict[str, dict]:
    """The three candidate ensembles; ``scale`` shrinks tree and round counts for quick runs."""
    def n(x: int) -> int:
        return max(1, int(round(x * scale)))
    return {
        "random_forest": dict(kind="forest", trees=n(200), depth=12),
        "boosted_subsampled": dict(kind="boosted", rounds=n(100), depth=6, rate=0.05, row_share=0.8, feature_share=0.8),
        "boosted_deep": dict(kind="boosted", rounds=n(600), depth=8, rate=0.05),
    }


def _fit_trees(encoded: EncodedRows, spec: dict) -> Transformer:
    params = {k: v for k, v in spec.items() if k != "kind"}
    if spec["kind"] == "boosted":
        return fit_boosted_trees(encoded.rows, BoostingSpec(**params), encoded.limits)
    return fit_forest(encoded.rows, **params, limits=encoded.limits)


TIME_OF_DAY_SQL = ("CASE WHEN {c} IS NOT NULL THEN format_string('%02d:%02d:%02d.%06d', "
                   "CAST(floor(pmod(unix_micros({c}), 86400000000) / 3600000000) AS INT), "
                   "CAST(floor(pmod(unix_micros({c}), 86400000000) / 60000000) % 60 AS INT), "
                   "CAST(floor(pmod(unix_micros({c}), 86400000000) / 1000000) % 60 AS INT), "
                   "CAST(pmod(unix_micros({c}), 86400000000) % 1000000 AS INT)) END")


def complete_rows(df: DataFrame, roles: FeatureRoles = FeatureRoles()) -> DataFrame:
    """Rows the model can learn from: those whose target is present."""
    return df.where(F.col(roles.target).isNotNull())


@dataclass(frozen=True)
class EncodedRows:
    """Training rows as ``_features`` and ``_label``, with the stages around a regressor."""

    rows: DataFrame
    before: list[Transformer]
    after: Transformer
    # The bins of the features and the number of rows, found once for all regressors.
    limits: tuple[list, int]


def _common_levels(rows: DataFrame, column: str, least: int) -> list[str]:
    """Levels that ``least`` rows or more hold, sorted; at most one per ``least`` rows."""
    found = rows.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") >= least)
    return sorted(r[0] for r in found.select(column).collect())


def _code_sql(column: str, levels: list[str]) -> str:
    """The place of a text among its levels from 0; their number for NULL and other texts."""
    if not levels:
        return "0D"
    # Hex digits spare any quoting of the texts.
    texts = ", ".join(f"CAST(X'{text.encode().hex()}' AS STRING)" for text in levels)
    return f"CAST(COALESCE(NULLIF(array_position(array({texts}), {column}), 0) - 1, {len(levels)}) AS DOUBLE)"


def encode_rows(train: DataFrame, roles: FeatureRoles = FeatureRoles()) -> EncodedRows:
    """Fit the encoders on the training rows and write the encoded rows for the regressors.

    Start times have microseconds, and nearly all of them differ.  The trees take
    every one as a level of its own, in ``_level``.  Those that ``LEAST_LEVEL_ROWS``
    rows share get an indicator among the features as well.
    """
    ensure_checkpoint_dir(train.sparkSession)
    rows = complete_rows(train, roles)
    prep = SQLTransformer(statement="SELECT *, " + TIME_OF_DAY_SQL.format(c=roles.instant)
                          + f" AS start_time, pmod(unix_micros({roles.instant}), {MICROS_PER_DAY}) AS _level FROM __THIS__")
    rows = prep.transform(rows.withColumn("_label", F.col(roles.target).cast("double")))
    texts = [c for c in roles.nominal if c != roles.instant]
    # Three small jobs at the same time, as starting each takes longer than its work.
    with ThreadPoolExecutor(3) as pool:
        fits = [pool.submit(inheritable_thread_target(train.sparkSession)(fit), rows, *args) for fit, *args in (
            (fit_standardizer, roles.numeric), (fit_levels, [*roles.ordinal, *texts]),
            (_common_levels, "start_time", LEAST_LEVEL_ROWS))]
        stats, levels, times = [f.result() for f in fits]
    nominal = {c: levels[c] for c in texts}
    if roles.instant in roles.nominal:
        nominal["start_time"] = times
    nominal = {c: found for c, found in nominal.items() if found}
    std_terms = []
    for c in roles.numeric:
        mean, sd = stats[c]
        expr = f"(CAST({c} AS DOUBLE) - {float(mean or 0)!r})"
        if sd:
            expr = f"{expr} / {float(sd)!r}"
        # A missing value counts as the mean of the training rows.
        std_terms.append(f"COALESCE({expr}, 0D) AS _std_{c}")
    # Start times can have thousands of levels, for which an indexer's hash table is faster.
    indexed = [c for c in nominal if c == "start_time"]
    code_terms = [f"{_code_sql(c, levels[c])} AS _code_{c}" for c in roles.ordinal]
    code_terms += [f"{_code_sql(c, found)} AS _nom_{c}" for c, found in nominal.items() if c not in indexed]
    numeric_sql = SQLTransformer(statement="SELECT *, " + ", ".join(std_terms + code_terms)
                                 + " FROM __THIS__")
    stages = [prep, numeric_sql, *[StringIndexerModel.from_labels(nominal[c], c, f"_nom_{c}", "keep") for c in indexed]]
    if nominal:
        # The last index stands for NULL and unseen levels; it gets no indicator.
        one_hot = OneHotEncoder(inputCols=[f"_nom_{c}" for c in nominal],
                                outputCols=[f"_hot_{c}" for c in nominal], dropLast=True)
        highest = [F.lit(float(len(found))).alias(f"_nom_{c}") for c, found in nominal.items()]
        stages.append(one_hot.fit(train.sparkSession.range(1).select(*highest)))
    stages.append(VectorAssembler(
        inputCols=[f"_std_{c}" for c in roles.numeric] + [f"_code_{c}" for c in roles.ordinal]
        + [f"_hot_{c}" for c in nominal],
        outputCol="_features", handleInvalid="keep"))
    usable = [f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in roles.numeric]
    usable += [f"({c} IS NULL OR _code_{c} < {len(levels[c])})" for c in roles.ordinal]
    mask = SQLTransformer(statement=(
        "SELECT *, CASE WHEN " + " AND ".join(usable)
        + f" THEN _prediction END AS {PREDICTION} FROM __THIS__"))
    encoded = PipelineModel(stages[1:]).transform(rows).select("_features", "_level", "_label").checkpoint()
    return EncodedRows(encoded, stages, mask, bin_limits(encoded))


def fit_regressor(encoded: EncodedRows, spec: dict) -> PipelineModel:
    """Fit one regressor on encoded rows; the result takes rows as they were before encoding."""
    return PipelineModel([*encoded.before, _fit_trees(encoded, spec), encoded.after])


def fit_premium_model(train: DataFrame, spec: dict, roles: FeatureRoles = FeatureRoles()) -> PipelineModel:
    """Fit encoders and one regressor on the training rows."""
    return fit_regressor(encode_rows(train, roles), spec)


def score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Append ``predicted_premium`` (unclipped) to the input columns."""
    return model.transform(df).select(*df.columns, PREDICTION)


def regression_metrics(df: DataFrame, label: str = TARGET, prediction: str = PREDICTION) -> DataFrame:
    """n, MAE, RMSE and RMSLE; only RMSLE clips negative predictions to 0."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    rows = df.where(y.isNotNull() & p.isNotNull())
    err = p - y
    log_err = F.log1p(y) - F.log1p(F.greatest(p, F.lit(0.0)))
    return rows.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                    F.sqrt(F.avg(err * err)).alias("rmse"),
                    F.sqrt(F.avg(log_err * log_err)).alias("rmsle"))


def constant_prediction_metrics(df: DataFrame, value: Column, label: str = TARGET) -> DataFrame:
    """Metrics of predicting one constant for every row."""
    return regression_metrics(df.withColumn("_const", value), label, "_const")
