"""Samples, splits, encoders, CSV round trips and a small premium model."""

from __future__ import annotations

import math
from threading import Event

import pytest
from pyspark.sql import functions as F

from claimlens.jobs import exports, modelling as jobs
from claimlens.operators import features, models, sampling
from claimlens.operators.impute import with_row_ids
from claimlens.plans import modelling
from claimlens.schema import NUMERIC_FEATURES
from claimlens.sources.csv_io import csv_load, csv_scan, read_csv, write_csv
from claimlens.sources.tables import policy_records
from claimlens.streaming.feed_stream import feed_stream
from claimlens.streaming.quote_stream import price_stream
from tests.conftest import assert_frames_match, assert_matches_sql, duck

CASES = [
    ("premium_baseline_metrics", jobs.PREMIUM_BASELINE_METRICS_SQL),
    ("standardize_quotes", jobs.STANDARDIZE_QUOTES_SQL),
    ("nominal_one_hot_quotes", jobs.NOMINAL_ONE_HOT_QUOTES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_encoders_match_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_csv_export_round_trip(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(exports.policy_csv_export(spark, data_dir), data_dir,
                       exports.POLICY_CSV_EXPORT_SQL)


def test_csv_keeps_blank_null_quotes_and_accents(spark, tmp_path):
    # Made-up text values for the test: commas, quotes, accents, blank and NULL.
    rows = [(1, 'a,b', 'x"y'), (2, '', None), (3, 'Suburbán', 'line\nbreak'), (4, None, '')]
    df = spark.createDataFrame(rows, "k bigint, s string, t string")
    write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_load_and_scan(spark, tmp_path):
    path = tmp_path / "in.csv"
    # Made-up extract for the test, CRLF line ends and quoted fields.
    path.write_bytes(b'id,name,age,amount\r\n1,"a,b",2.0,2.5\r\n2,"",NA,"3"\r\n3,"x""y", 7 ,\r\n')
    loaded = csv_load(spark, str(path), ["id", "occupation", "age", "premium_amount"])
    got = sorted((r.id, r.occupation, r.age, None if r.premium_amount is None else int(r.premium_amount))
                 for r in loaded.collect())
    assert got == [(1, "a,b", 2, 3), (2, None, None, 3), (3, 'x"y', 7, None)]
    scanned = csv_scan(spark, str(path))
    types = dict(scanned.dtypes)
    assert types["id"] == "bigint" and types["age"] == "double" and types["name"] == "string"


def test_sample_and_split_sizes(spark, small_dir):
    policies = policy_records(spark, small_dir)
    sample = modelling.model_sample(policies, n=300)
    assert sample.count() == 300
    assert sample.subtract(policies).count() == 0
    again = modelling.model_sample(policies, n=300)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, sample.collect()), key=str)
    parts = {r[0]: r[1] for r in modelling.split(sample).groupBy("split").count().collect()}
    assert parts == {"train": 180, "validation": 60, "test": 60}
    with pytest.raises(ValueError):
        sampling.sample_exact(policies, policies.count() + 1)


def test_split_of_eleven_rows(spark):
    df = spark.range(11).withColumnRenamed("id", "k")
    parts = {r[0]: r[1] for r in sampling.split_three_way(df).groupBy("split").count().collect()}
    assert parts == {"train": 6, "validation": 2, "test": 3}


@pytest.mark.parametrize("n", [1, 17, 250, 999])
def test_exact_sizes(spark, n):
    df = spark.range(1000).withColumn("v", F.col("id") % 7)
    assert sampling.sample_exact(df, n, seed=n).count() == n


def test_export_sample_is_disjoint(spark, small_dir):
    policies = policy_records(spark, small_dir)
    model_rows = modelling.model_sample(policies, n=200)
    export = modelling.export_sample(policies, n=150, model_n=200)
    assert export.count() == 150
    assert export.intersect(model_rows).count() == 0


def test_metrics_hand_case(spark):
    df = spark.createDataFrame([(0.0, -2.0), (3.0, 1.0)], "premium_amount double, predicted_premium double")
    m = models.regression_metrics(df).first()
    assert (m.mae, m.rmse, round(m.rmsle, 6)) == (2.0, 2.0, 0.490129)


def test_small_model_beats_the_mean_and_reloads(spark, small_dir, tmp_path):
    from pyspark.ml import PipelineModel
    policies = policy_records(spark, small_dir)
    parts = modelling.split(modelling.model_sample(policies, n=900)).persist()
    train, test = parts.where("split = 'train'"), parts.where("split = 'test'")
    spec = models.model_specs(scale=0.1)["random_forest"]
    model = models.fit_premium_model(train, spec)
    m = modelling.evaluate(model, test).first()
    mean = train.select(F.avg("premium_amount")).scalar()
    base = models.constant_prediction_metrics(models.complete_rows(test), mean).first()
    assert m.rmsle < base.rmsle
    model.write().save(str(tmp_path / "m"))
    again = PipelineModel.load(str(tmp_path / "m"))
    quotes = spark.read.parquet(small_dir + "/quote_requests.parquet")
    a = models.score(quotes, model).select("quote_id", F.col("predicted_premium").alias("a"))
    b = models.score(quotes, again).select("quote_id", F.col("predicted_premium").alias("b"))
    j = a.join(b, "quote_id")
    assert j.where("NOT (a <=> b)").count() == 0
    assert j.where("a IS NOT NULL").count() > 0
    # An unseen marital status still gets a price; an unseen ordinal level does not.
    widowed = quotes.where("marital_status = 'Widowed'")
    odd = quotes.limit(5).withColumn("location", F.lit("Atlantis"))
    assert models.score(odd, model).where("predicted_premium IS NOT NULL").count() == 0
    assert widowed.count() == 0 or models.score(widowed, model).count() == widowed.count()


def test_workflow_compares_tests_and_refits(spark, small_dir, tmp_path):
    sample = modelling.model_sample(policy_records(spark, small_dir), n=600)
    parts = modelling.split(sample).persist()
    train, validation, test = (parts.where(F.col("split") == name) for name in ("train", "validation", "test"))
    specs, store = models.model_specs(scale=0.02), str(tmp_path / "store")
    comparison = modelling.compare_models(store, train, validation, specs)
    rows = {r["model"]: r for r in comparison.collect()}
    assert set(rows) == set(specs) and all(r["n"] == 120 for r in rows.values())
    name, metrics = modelling.holdout(store, train, test, comparison, specs)
    assert name == min(rows, key=lambda m: rows[m]["rmsle"]) and metrics.first()["n"] == 120
    _, summary = modelling.final_model(store, sample, name, specs)
    assert summary.first()["n_training_rows"] == 600 and modelling.final_model_name(store) == name


def test_a_start_time_gets_an_indicator_when_many_rows_share_it(spark, small_dir):
    rows = policy_records(spark, small_dir).where("premium_amount > 0").limit(200)
    shared = rows.withColumn("policy_start_date", F.expr("timestamp'2024-01-01 08:00:00' + make_dt_interval(id % 9)"))
    first = [models.encode_rows(r).rows.first() for r in (rows, shared)]
    assert first[1]["_features"].size == first[0]["_features"].size + 1
    assert first[1]["_level"] % 1_000_000 == 0


def test_quotes_without_a_number_get_no_price(spark, small_dir, tmp_path):
    parts = policy_records(spark, small_dir).where("premium_amount > 0").limit(300)
    model = models.fit_premium_model(parts, models.model_specs(scale=0.05)["boosted_subsampled"])
    quotes = spark.read.parquet(small_dir + "/quote_requests.parquet")
    priced = models.score(quotes, model)
    missing = " or ".join(f"{c} is null" for c in NUMERIC_FEATURES)
    assert not priced.where(missing).isEmpty() and priced.where(missing).where("predicted_premium is not null").isEmpty()
    assert priced.where(f"not ({missing})").where("predicted_premium is null").isEmpty()
    table = str(tmp_path / "quotes")
    want = sorted(map(str, priced.collect()))
    for part in (quotes.where("quote_id % 2 = 0"), quotes.where("quote_id % 2 = 1 or quote_id % 10 = 0")):
        # The second delivery repeats some quotes.
        part.write.mode("append").parquet(table)
        streamed = price_stream(feed_stream(spark, table), model, str(tmp_path / "work"))
    assert sorted(map(str, streamed.select(priced.columns).collect())) == want


def test_backtest_by_hand(spark):
    rows = [(1, "2025-01-31 23:59:59", 100.0), (2, "2025-01-05 00:00:00", None), (3, "2025-02-01 00:00:00", -5.0),
            (4, "2025-02-02 00:00:00", 50.0)]
    priced = spark.createDataFrame(rows, "quote_id long, at string, predicted_premium double").withColumn(
        "requested_at", F.to_timestamp("at"))
    # Made-up contracts: issued again, of an unknown quote, without a usable premium.
    bound = [(1, 1, 90.0), (1, 2, 110.0), (1, 2, 120.0), (1, 3, None), (2, 1, 70.0), (3, 1, 5.0), (4, 1, 0.0), (9, 1, 1.0)]
    outcomes = spark.createDataFrame(bound, "quote_id long, s long, premium_amount double").withColumn(
        "bound_at", F.timestamp_seconds("s"))
    january, february = modelling.price_backtest(priced, outcomes).orderBy("request_month").collect()
    assert tuple(january)[1:8] == (2, 2, 1, 95.0, 100.0, 20.0, 20.0) and abs(january.rmsle - math.log(121 / 101)) < 1e-12
    assert tuple(february)[1:8] == (2, 1, 1, 5.0, -5.0, 10.0, 10.0) and abs(february.rmsle - math.log(6)) < 1e-12


def test_copies_are_drawn_independently(spark, tmp_path):
    path = str(tmp_path / "copies")
    spark.range(3).selectExpr("id", "10.0D as premium_amount").crossJoin(spark.range(400).select()).write.parquet(path)
    rows = with_row_ids(spark.read.parquet(path))
    drawn = {r["id"]: r["count"] for r in modelling.model_sample(rows, n=600).groupBy("id").count().collect()}
    assert sum(drawn.values()) == 600 and all(150 <= n <= 250 for n in drawn.values())
    rest = modelling.export_sample(rows, n=1_000, model_n=600).groupBy("id").count().collect()
    assert {r["id"]: r["count"] for r in rest} == {i: 400 - n for i, n in drawn.items()}
    assert modelling.model_sample(rows).count() == 400


def test_cleaned_sample_has_complete_features(spark, small_dir):
    sample = jobs.cleaned_model_sample(spark, small_dir)
    assert sample.columns == policy_records(spark, small_dir).columns and sample.count() > 100
    assert sample.where("age is null or occupation is null or health_score is null or premium_amount <= 0").isEmpty()


def test_feature_manifest_needs_no_model(spark, small_dir):
    row = jobs.feature_manifest(spark, small_dir).first()
    assert [len(x) for x in row] == [8, 7, 4]


def test_all_unseen_levels_are_reported(spark):
    rows = spark.createDataFrame([(i, f"level{i}") for i in range(9)], "id long, a string")
    with pytest.raises(features.UnseenLevelError) as error:
        features.ordinal_codes(rows, "id", {"a": ["level0"]})
    assert all(f"level{i}" in str(error.value) for i in range(1, 9))


def test_work_without_a_chosen_model_goes_on_while_candidates_train(spark, small_dir, tmp_path, monkeypatch):
    parts = modelling.split(modelling.model_sample(policy_records(spark, small_dir), n=300)).persist()
    train, validation = (parts.where(F.col("split") == name) for name in ("train", "validation"))
    specs, store, called = {"boosted_subsampled": models.model_specs(0.02)["boosted_subsampled"]}, str(tmp_path), Event()
    fit = models.fit_regressor

    def patient_fit(*args):
        assert called.wait(60)
        return fit(*args)

    monkeypatch.setattr(models, "fit_regressor", patient_fit)
    assert modelling.compare_models(store, train, validation, specs, called.set).first()["n"] == 60
    encoded = models.encode_rows(parts.drop("split"))
    # Text levels are coded by one expression: few stages are saved and loaded.
    assert len(encoded.before) <= 4
    monkeypatch.setattr(models, "encode_rows", None)
    _, summary = modelling.final_model(store, parts, "boosted_subsampled", specs, encoded)
    assert summary.first()["n_training_rows"] == 300
