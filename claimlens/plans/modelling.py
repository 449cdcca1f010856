"""Premium modelling workflow: sample, split, compare, test, refit, save, score, export.

Fitted models live in a model store folder.  A step whose output is already
committed there (a model saved completely, a comparison written) is read
back instead of being recomputed, so scoring jobs reuse the final model and
a stopped workflow resumes where it stopped.  Nothing in the store is ever
overwritten or deleted.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.convert import utc_date
from claimlens.operators import models, sampling
from claimlens.schema import NOMINAL_FEATURES, NUMERIC_FEATURES, ORDINAL_FEATURES
from claimlens.sources.publish import committed

SAMPLE_ROWS = 300_000
MODEL_SEED = 101
SPLIT_SEED = 42
EXPORT_SEED = 202


def eligible_rows(policies: DataFrame) -> DataFrame:
    """Policies a premium model may learn from: premium above zero."""
    return policies.where(F.col("premium_amount") > 0)


def model_sample(policies: DataFrame, n: int = SAMPLE_ROWS, seed: int = MODEL_SEED,
                 keep_id: bool = False) -> DataFrame:
    """Exactly ``n`` eligible rows, or a third of them where there are fewer than ``n``."""
    rows = eligible_rows(policies)
    total = rows.count()
    return sampling.sample_exact(rows, n if total >= n else total // 3, seed, keep_id, total)


def export_sample(policies: DataFrame, n: int = SAMPLE_ROWS, seed: int = EXPORT_SEED,
                  model_n: int = SAMPLE_ROWS, model_seed: int = MODEL_SEED) -> DataFrame:
    """A second sample of ``n`` eligible rows that shares no row with the model sample.

    Copies are separate rows.  Where fewer than ``n`` rows remain, all are taken.
    """
    rows = eligible_rows(policies)
    total = rows.count()
    drawn = model_n if total >= model_n else total // 3
    remaining = (sampling.rank_parts(rows, [drawn], model_seed, total, keep_id=True)
                 .where("_part = 1").drop("_part"))
    return sampling.sample_exact(remaining, min(n, total - drawn), seed)


def split(sample: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return sampling.split_three_way(sample, seed)


def evaluate(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Errors over all rows; an ordinal value unseen in training counts as one above the highest code."""
    return models.regression_metrics(model.transform(rows), prediction="_prediction")


def _save(spark: SparkSession, model: PipelineModel, path: str) -> None:
    model.write().save(path)
    spark.createDataFrame([("saved",)], "value string").coalesce(1).write.text(path + "_done")


def _load_or_fit(spark: SparkSession, path: str, fit) -> PipelineModel:
    if committed(spark, path + "_done"):
        return PipelineModel.load(path)
    model = fit()
    _save(spark, model, path)
    return model


def compare_models(store: str, train: DataFrame, validation: DataFrame, specs: dict[str, dict] | None = None,
                   meanwhile: Callable[[], None] | None = None) -> DataFrame:
    """Fit all candidates at the same time on the training rows; metrics on the validation rows.

    ``meanwhile`` is called while they train, for work that needs none of them.
    """
    spark = train.sparkSession
    specs = models.model_specs() if specs is None else specs
    out = os.path.join(store, "comparison")
    if committed(spark, out):
        return spark.read.parquet(out)
    encoded = models.encode_rows(train)

    def measured(name: str) -> tuple:
        path = os.path.join(store, "candidates", name)
        if committed(spark, path + "_done"):
            m = evaluate(PipelineModel.load(path), validation).first()
        else:
            model = models.fit_regressor(encoded, specs[name])
            saving = pool.submit(inheritable_thread_target(spark)(_save), spark, model, path)
            m = evaluate(model, validation).first()
            saving.result()
        return name, m["n"], m["mae"], m["rmse"], m["rmsle"]

    # A boosted model keeps few tasks busy, which leaves room for the other fits.  Each is measured while it is saved.
    with ThreadPoolExecutor(2 * len(specs)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(measured), name) for name in specs]
        if meanwhile is not None:
            meanwhile()
        parts = [r.result() for r in running]
    spark.createDataFrame(parts, "model string, n bigint, mae double, rmse double, rmsle double") \
        .coalesce(1).write.parquet(out)
    return spark.read.parquet(out)


def chosen_model(comparison: DataFrame) -> str:
    """The candidate with the lowest validation RMSLE (three rows reach the driver)."""
    best = comparison.orderBy(F.asc_nulls_last("rmsle"), "model").first()
    return best["model"]


def holdout(store: str, train: DataFrame, test: DataFrame, comparison: DataFrame,
            specs: dict[str, dict] | None = None) -> tuple[str, DataFrame]:
    """The chosen model fitted on the training rows, measured on the test rows.

    Refitting on the same rows with the same seed reproduces the candidate
    fitted during the comparison, so that saved candidate is used.
    """
    specs = models.model_specs() if specs is None else specs
    name = chosen_model(comparison)
    model = _load_or_fit(train.sparkSession, os.path.join(store, "candidates", name),
                         lambda: models.fit_premium_model(train, specs[name]))
    return name, evaluate(model, test)


def price_backtest(priced: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Predicted premiums of quotes against those later charged, per UTC month of the request.

    ``priced`` has one row per quote with ``predicted_premium``.  A quote's
    latest contract counts; contracts without a premium above zero don't.
    """
    charged = (outcomes.where((F.col("premium_amount") > 0) & ~F.isnan("premium_amount")).groupBy("quote_id")
               .agg(F.max(F.struct("bound_at", "premium_amount"))["premium_amount"].alias("y")))
    p, y = F.col(models.PREDICTION), F.col("y")
    rows = priced.select("quote_id", utc_date(F.col("requested_at")).alias("day"), p).join(charged, "quote_id", "left")
    both = p.isNotNull() & y.isNotNull()
    error, log_error = p - y, F.log1p(y) - F.log1p(F.greatest(p, F.lit(0.0)))
    return rows.groupBy(F.trunc("day", "month").alias("request_month")).agg(
        F.count(F.lit(1)).alias("quotes"), F.count(y).alias("written"), F.count_if(both).alias("compared"),
        F.avg(y).alias("mean_charged"), F.avg(F.when(both, p)).alias("mean_predicted"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"), F.sqrt(F.avg(F.when(both, log_error * log_error))).alias("rmsle"))


def manifest_frame(policies: DataFrame) -> DataFrame:
    """One row: the numeric, ordinal and nominal features among the columns of ``policies``."""
    lists = [[c for c in names if c in policies.columns]
             for names in (NUMERIC_FEATURES, ORDINAL_FEATURES, NOMINAL_FEATURES)]
    return policies.sparkSession.createDataFrame(
        [tuple(lists)],
        "numeric_columns array<string>, ordinal_columns array<string>, nominal_columns array<string>")


def final_model(store: str, sample: DataFrame, name: str, specs: dict[str, dict] | None = None,
                encoded: models.EncodedRows | None = None) -> tuple[PipelineModel, DataFrame]:
    """Refit encoders and the chosen model on the whole sample; save it with its manifest.

    ``encoded`` is the sample as ``encode_rows`` returns it, if known.
    """
    spark = sample.sparkSession
    specs = models.model_specs() if specs is None else specs
    path = os.path.join(store, "final", "model")
    model = _load_or_fit(spark, path, lambda: models.fit_regressor(encoded or models.encode_rows(sample), specs[name]))
    manifest = os.path.join(store, "final", "feature_manifest")
    if not committed(spark, manifest):
        manifest_frame(sample).coalesce(1).write.json(manifest)
    info = os.path.join(store, "final", "info")
    if not committed(spark, info):
        spark.createDataFrame([(json.dumps({"model": name}),)], "value string") \
            .coalesce(1).write.text(info)
    m = evaluate(model, sample)
    summary = m.select(F.lit(name).alias("model"), F.col("n").alias("n_training_rows"),
                       F.col("rmsle").alias("training_rmsle"))
    return model, summary


def final_model_name(store: str) -> str | None:
    spark = SparkSession.getActiveSession()
    info = os.path.join(store, "final", "info")
    if not committed(spark, info):
        return None
    return json.loads(spark.read.text(info).first()[0])["model"]
