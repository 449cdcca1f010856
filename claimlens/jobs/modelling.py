"""Premium modelling jobs: samples, split, model comparison, holdout test, final
model, scoring of quotes and of the export sample, feature encoders on quotes."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import features, models, sampling
from claimlens.operators.impute import with_row_ids
from claimlens.plans import modelling
from claimlens.plans.cleaning import clean_policies
from claimlens.schema import NUMERIC_FEATURES, ORDINAL_FEATURES
from claimlens.sources.publish import committed, new_folder, run_folder
from claimlens.sources.tables import policy_records, quote_outcomes, quote_requests
from claimlens.sources.csv_io import write_csv

NOMINAL_TEXT = ["gender", "marital_status", "smoking_status"]


def model_store(spark: SparkSession, data_dir: str) -> str:
    """Model store folder of the policy table's present files: other files, another folder."""
    files = policy_records(spark, data_dir).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    names = F.xxhash64("file_path", "file_size", "file_modification_time")
    stamp = files.agg(F.count("*"), F.sum(names.cast("decimal(38,0)"))).first()
    return run_folder(spark, "models", hashlib.sha1(repr(tuple(stamp)).encode()).hexdigest()[:16])


def _policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The policy table with row ids, by which copies of a row are drawn independently."""
    return with_row_ids(policy_records(spark, data_dir))


def _kept(rows: DataFrame) -> DataFrame:
    """The rows in memory, one part per core: training passes over them many times."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism).persist()


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.split(_kept(modelling.model_sample(_policies(spark, data_dir), keep_id=True)))


def model_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.model_sample(_policies(spark, data_dir))


def cleaned_model_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model sample drawn from the cleaned policy table, so that models learn from complete rows."""
    return modelling.model_sample(clean_policies(_policies(spark, data_dir)))


def train_validation_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir)


def export_sample_disjoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.export_sample(_policies(spark, data_dir))


def premium_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = modelling.eligible_rows(policy_records(spark, data_dir))
    mean = rows.select(F.avg("premium_amount")).scalar()
    m = models.constant_prediction_metrics(rows, mean)
    return m.select("n", mean.alias("mean_premium"), "mae", "rmse", "rmsle")


def _comparison(store: str, parts: DataFrame, meanwhile: Callable[[], None] | None = None) -> DataFrame:
    return modelling.compare_models(store, parts.where("split = 'train'"), parts.where("split = 'validation'"),
                                    meanwhile=meanwhile)


def premium_model_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    comparison = _comparison(model_store(spark, data_dir), _kept(_split(spark, data_dir)))
    return comparison.select("model", "mae", "rmse", "rmsle")


def premium_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    store, parts = model_store(spark, data_dir), _kept(_split(spark, data_dir))
    comparison = _comparison(store, parts)
    name, m = modelling.holdout(store, parts.where("split = 'train'"),
                                parts.where("split = 'test'"), comparison)
    return m.select(F.lit(name).alias("model"), "mae", "rmse", "rmsle")


def _final(store: str, parts: DataFrame) -> tuple[PipelineModel, DataFrame]:
    # The three parts together are the model sample.
    sample, name, encoded = parts.drop("split"), modelling.final_model_name(store), []
    if name is None:
        # Whichever candidate is chosen, the final model learns from the same rows: they are encoded while these train.
        name = modelling.chosen_model(_comparison(store, parts, lambda: encoded.append(models.encode_rows(sample))))
    return modelling.final_model(store, sample, name, encoded=encoded[0] if encoded else None)


def premium_model_final(spark: SparkSession, data_dir: str) -> DataFrame:
    _, summary = _final(model_store(spark, data_dir), _kept(_split(spark, data_dir)))
    return summary


def final_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved final model, fitted first if the store has none."""
    store = model_store(spark, data_dir)
    path = os.path.join(store, "final", "model")
    if modelling.final_model_name(store) is not None:
        return PipelineModel.load(path)
    model, _ = _final(store, _kept(_split(spark, data_dir)))
    return model


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature lists of the policy table, written beside the saved model."""
    store = model_store(spark, data_dir)
    path = os.path.join(store, "final", "feature_manifest")
    if not committed(spark, path):
        modelling.manifest_frame(policy_records(spark, data_dir)).coalesce(1).write.json(path)
    return spark.read.schema(
        "numeric_columns array<string>, ordinal_columns array<string>, nominal_columns array<string>"
    ).json(path)


def score_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.score(quote_requests(spark, data_dir), final_model(spark, data_dir))


def quote_price_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close the model's prices for quotes came to the premiums charged, month by month."""
    return modelling.price_backtest(score_quotes(spark, data_dir), quote_outcomes(spark, data_dir))


def quote_premium_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = score_quotes(spark, data_dir)
    return scored.groupBy("policy_type", "location").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count(models.PREDICTION).alias("priced"),
        F.avg(models.PREDICTION).alias("mean_predicted_premium"))


def scored_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the export sample, write it as CSV for the dashboard, return the rows."""
    scored = models.score(modelling.export_sample(_policies(spark, data_dir)),
                          final_model(spark, data_dir))
    folder = new_folder(spark, "exports", "scored_policies")
    write_csv(scored, folder)
    return scored


def model_reload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the final model again, load it, and compare predictions on the quotes."""
    model = final_model(spark, data_dir)
    path = new_folder(spark, "reload_check", "model")
    model.write().save(path)
    reloaded = PipelineModel.load(path)
    quotes = quote_requests(spark, data_dir)
    a = models.score(quotes, model).select("quote_id", F.col(models.PREDICTION).alias("a"))
    b = models.score(quotes, reloaded).select("quote_id", F.col(models.PREDICTION).alias("b"))
    both = a.join(b, "quote_id")
    return both.agg(
        F.count_if(F.col("a").isNotNull() & F.col("b").isNotNull()).alias("rows_compared"),
        F.coalesce(F.max(F.abs(F.col("a") - F.col("b"))), F.lit(0.0)).alias("max_abs_difference"),
        F.count_if(F.col("a").isNull() != F.col("b").isNull()).alias("mismatched_nulls"))


def premium_model_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole workflow; one row per model and split evaluated."""
    store, parts = model_store(spark, data_dir), _kept(_split(spark, data_dir))
    _final(store, parts)
    comparison = _comparison(store, parts)
    name, test_m = modelling.holdout(store, parts.where("split = 'train'"),
                                     parts.where("split = 'test'"), comparison)
    scored_export(spark, data_dir)
    val = comparison.select("model", F.lit("validation").alias("split"), "n", "mae", "rmse", "rmsle")
    test = test_m.select(F.lit(name).alias("model"), F.lit("test").alias("split"),
                         "n", "mae", "rmse", "rmsle")
    return val.unionByName(test)


def nominal_one_hot_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    levels = features.fit_levels(policy_records(spark, data_dir), NOMINAL_TEXT)
    return features.one_hot_long(quote_requests(spark, data_dir), "quote_id", levels)


def ordinal_codes_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    levels = features.fit_levels(policy_records(spark, data_dir), ORDINAL_FEATURES)
    return features.ordinal_codes(quote_requests(spark, data_dir), "quote_id", levels)


def standardize_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = features.fit_standardizer(policy_records(spark, data_dir), NUMERIC_FEATURES)
    quotes = quote_requests(spark, data_dir)
    return quotes.select("quote_id", *[features.standardized(F.col(c), *stats[c]).alias(c)
                                       for c in NUMERIC_FEATURES])


def sample_vs_population_premium(spark: SparkSession, data_dir: str,
                                 n: int = modelling.SAMPLE_ROWS) -> DataFrame:
    """Premium histogram of the whole table beside a uniform sample of min(n, rows) rows."""
    from claimlens.operators.distribution import shared_bin_counts
    policies = policy_records(spark, data_dir)
    total = policies.count()
    sample = sampling.sample_exact(_policies(spark, data_dir), min(n, total), modelling.MODEL_SEED)
    return shared_bin_counts(policies, sample, "premium_amount")


PREMIUM_BASELINE_METRICS_SQL = """WITH r AS (SELECT premium_amount AS y FROM policy_records WHERE premium_amount > 0),
m AS (SELECT avg(y) AS p FROM r)
SELECT count(*) AS n, any_value(p) AS mean_premium, avg(abs(p - y)) AS mae, sqrt(avg((p - y) * (p - y))) AS rmse,
  sqrt(avg((ln(1 + y) - ln(1 + greatest(p, 0))) * (ln(1 + y) - ln(1 + greatest(p, 0))))) AS rmsle
FROM r, m"""

STANDARDIZE_QUOTES_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in NUMERIC_FEATURES) + \
    " FROM policy_records) SELECT quote_id, " + ", ".join(
    f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE {c} - m_{c} END AS {c}"
    for c in NUMERIC_FEATURES) + " FROM quote_requests, s"

NOMINAL_ONE_HOT_QUOTES_SQL = " UNION ALL ".join(
    f"""SELECT q.quote_id, '{c}' AS column_name, CAST(l.i AS INTEGER) AS level_index,
  CAST((SELECT count(DISTINCT {c}) FROM policy_records) AS INTEGER) AS n_levels
FROM quote_requests q LEFT JOIN (SELECT v, row_number() OVER (ORDER BY v COLLATE "binary") - 1 AS i
  FROM (SELECT DISTINCT {c} AS v FROM policy_records WHERE {c} IS NOT NULL)) l ON q.{c} = l.v"""
    for c in NOMINAL_TEXT)
