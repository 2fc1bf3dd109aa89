"""Model properties: metric fixtures, fills, slots, least-squares parity,
forest bounds, bundle round trip and scoring rules."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators import cleaning, modeling
from orderlens.operators.scoring import INVALID_NUMBERS, score_requests
from orderlens.schema import SCORE_REQUEST_SCHEMA
from orderlens.sources.bundle import MissingBundleError, load_bundle, require_bundle, save_bundle
from orderlens.sources.tables import read_order_feed

SMALL_FOREST = {"trees": 10, "depth": 5}


def test_metrics_fixture(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, 6.0)], "sales double, prediction double")
    row = modeling.regression_metrics(df, "m").first()
    assert (row["n"], row["rmse"], row["mae"], row["r2"]) == (4, 1.0, 0.5, 0.2)


def test_r2_with_constant_labels(spark):
    exact = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "sales double, prediction double")
    off = spark.createDataFrame([(5.0, 5.0), (5.0, 6.0)], "sales double, prediction double")
    assert modeling.regression_metrics(exact, "m").first()["r2"] == 1.0
    assert modeling.regression_metrics(off, "m").first()["r2"] == 0.0


def test_median_fill_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "profit double")
    assert cleaning.fill_numeric_medians(df.withColumn("quantity", F.lit(None).cast("double"))).collect()[0]["median"] == 2.5


def test_one_hot_slots_and_unseen_values(spark):
    train = spark.createDataFrame([("b", "x"), ("a", "x"), ("c", "x")], "region string, category string")
    slots = modeling.one_hot_region_category(train).filter("feature = 'region'").orderBy("slot").collect()
    assert [(r["value"], r["slot"]) for r in slots] == [("a", 0), ("b", 1), ("c", 2)]
    encoder = modeling.FeatureEncoder(regions=["a", "b", "c"], categories=["x"], fills={"region": "a", "category": "x"})
    rows = spark.createDataFrame([("a",), ("c",), ("z",)], "region string").select(
        "region", F.lit("x").alias("category"), F.lit(1.0).alias("quantity"), F.lit(1.0).alias("profit"),
        F.lit(1.0).alias("order_month"),
    )
    got = [r["f"][:3] for r in rows.select(encoder.feature_array().alias("f")).collect()]
    assert got == [[1.0, 0.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 0.0]]


def test_selection_uses_rounded_rmse_and_prefers_first():
    metrics = [{"model": "Linear Regression", "rmse": round(10.004, 2)}, {"model": "Forest", "rmse": round(10.001, 2)}]
    assert modeling.select_best(metrics) == "Linear Regression"
    assert modeling.select_best([{"model": "a", "rmse": 3.0}, {"model": "b", "rmse": 2.0}]) == "b"


def test_holdout_split_is_stable_and_near_a_fifth(spark, sf001):
    clean = cleaning.clean_orders(read_order_feed(spark, sf001))
    a = modeling.holdout_split(clean).select("order_id", "is_test")
    b = modeling.holdout_split(clean.repartition(3)).select("order_id", "is_test")
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.filter("is_test").count() / a.count()
    assert 0.17 < share < 0.23
    per_id = a.groupBy("order_id").agg(F.countDistinct("is_test").alias("k"))
    assert per_id.filter("k > 1").count() == 0


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    feed = read_order_feed(spark, os.path.join(data_root, "sf0.001"))
    split = modeling.holdout_split(cleaning.clean_orders(feed)).cache()
    train = split.filter(~F.col("is_test"))
    encoder = modeling.fit_encoder(train)
    return split, train, encoder


def test_linear_fitted_values_match_least_squares(spark, fitted):
    split, train, encoder = fitted
    model = modeling.fit_model(train, encoder, modeling.LINEAR)
    vectors = modeling.assemble_feature_vectors(split, encoder).filter(~F.col("is_test")).collect()
    x = np.array([r["features"] for r in vectors])
    y = np.array([r["sales"] for r in vectors])
    design = np.hstack([x, np.ones((len(x), 1))])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    expected = design @ coef
    got = np.array([r["prediction"] for r in modeling.predict(model, train).collect()])
    order = np.argsort(y)
    assert len(got) == len(expected)
    preds = modeling.predict(model, train).select("sales", "prediction").collect()
    residuals = np.array([r["sales"] - r["prediction"] for r in preds])
    assert abs(residuals.sum()) < 1e-6 * len(residuals) * max(1.0, np.abs(y).mean())
    got_sorted = np.sort(got)
    assert np.allclose(got_sorted, np.sort(expected), rtol=1e-6, atol=1e-4)
    del order


def test_forest_predictions_within_training_range(spark, fitted):
    split, train, encoder = fitted
    model = modeling.fit_model(train, encoder, modeling.FOREST, SMALL_FOREST)
    test = split.filter("is_test")
    lo, hi = train.agg(F.min("sales"), F.max("sales")).first()
    preds = [r["prediction"] for r in modeling.predict(model, test).collect()]
    assert preds and all(lo - 1e-9 <= p <= hi + 1e-9 for p in preds)
    importance = modeling.feature_importance(model, encoder, spark).collect()
    assert len(importance) == len(encoder.regions) + len(encoder.categories) + 3
    assert all(r["importance"] >= 0 for r in importance)
    assert abs(sum(r["importance"] for r in importance) - 1.0) < 1e-9
    top = modeling.top_features(modeling.feature_importance(model, encoder, spark)).collect()
    assert [r["rank"] for r in top] == list(range(1, min(10, len(importance)) + 1))


def test_bundle_round_trip_and_scoring_rules(spark, fitted, scratch_dir):
    split, train, encoder = fitted
    model = modeling.fit_model(train, encoder, modeling.LINEAR)
    path = os.path.join(scratch_dir, "bundle")
    with pytest.raises(MissingBundleError):
        require_bundle(spark, path)
    metrics = [{"model": modeling.LINEAR, "rmse": 1.0, "mae": 1.0, "r2": 0.5}]
    meta = save_bundle(spark, path, modeling.LINEAR, model, encoder, metrics, encoder.regions, encoder.categories,
                       trained_on=dt.date(2026, 1, 1)).first()
    assert meta["model_name"] == modeling.LINEAR and meta["features"][0] == "Region"
    bundle = load_bundle(spark, path)
    before = modeling.predict(model, split).select("prediction").collect()
    after = modeling.predict(bundle.model, split).select("prediction").collect()
    assert before == after

    when = dt.datetime(2026, 3, 4, 5, 6, 7)
    region = encoder.regions[0]
    category = encoder.categories[0]
    # Form entries made up for the test: a word, nan, an unseen region, a very negative profit.
    requests = spark.createDataFrame(
        [
            (1, when, region, category, "abc", "10"),
            (2, when, region, category, "nan", "10"),
            (3, when, "Frontier", category, "2", "10"),
            (4, when, region, category, "2", "-1000000"),
            (5, when, None, None, " 3 ", "1e2"),
        ],
        SCORE_REQUEST_SCHEMA,
    )
    scored = {r["request_id"]: r for r in score_requests(requests, bundle).collect()}
    assert scored[1]["error"] == INVALID_NUMBERS and scored[1]["prediction"] is None
    assert scored[1]["quantity"] is None and scored[1]["profit"] is None
    assert scored[2]["error"] is None and scored[2]["quantity"] is None and scored[2]["prediction"] is not None
    assert scored[3]["prediction"] is not None
    assert scored[4]["prediction"] == 0.0
    assert scored[5]["quantity"] == 3.0 and scored[5]["profit"] == 100.0
    assert all(r["order_month"] == 3 for r in scored.values())
    assert all(r["prediction"] is None or r["prediction"] >= 0 for r in scored.values())


def test_encoder_stage_in_a_saved_pipeline(spark, fitted, scratch_dir):
    from pyspark.ml import Pipeline, PipelineModel

    from orderlens.operators.encoder_stage import OrderFeatureEncoder

    split, train, encoder = fitted
    pipeline = Pipeline(stages=[OrderFeatureEncoder(dropFirst=True), modeling.linear_regression()]).fit(train)
    assert pipeline.stages[0].encoder() == encoder
    path = os.path.join(scratch_dir, "pipeline")
    pipeline.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    before = modeling.predict(pipeline, split).select("prediction").collect()
    after = modeling.predict(reloaded, split).select("prediction").collect()
    assert before == after


def test_validation_with_fixed_month(spark):
    from orderlens.operators.scoring import validate_score_requests

    when = dt.datetime(2026, 12, 31, 23, 59, 59)
    requests = spark.createDataFrame([(1, when, "A", "B", "1", "2")], SCORE_REQUEST_SCHEMA)
    assert validate_score_requests(requests).first()["order_month"] == 12
    assert validate_score_requests(requests, month=7).first()["order_month"] == 7
