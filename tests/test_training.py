"""The whole training job on a small feed: every output is written, exactly
one model is selected, and a rerun replaces what the first run wrote."""

from __future__ import annotations

import os

from orderlens.operators import modeling
from orderlens.plans.training import CHART_TABLES, train_sales_model
from orderlens.sources.bundle import load_bundle
from orderlens.sources.exports import read_csv
from orderlens.sources.tables import read_order_feed

SMALL_FOREST = {"trees": 8, "depth": 4}


def test_training_job_outputs(spark, data_root, scratch_dir):
    feed = read_order_feed(spark, os.path.join(data_root, "sf0.001"))
    out = os.path.join(scratch_dir, "training")
    run = train_sales_model(feed, out, forest_params=SMALL_FOREST, database="retail_training",
                            table_location=os.path.join(scratch_dir, "warehouse"))
    metrics = {r["model"]: r for r in run.metrics.collect()}
    assert set(metrics) == {modeling.LINEAR, modeling.FOREST}
    assert sum(r["selected"] for r in metrics.values()) == 1
    assert metrics[run.best]["selected"]
    linear = modeling.regression_metrics(run.test_predictions[modeling.LINEAR], modeling.LINEAR).first()
    assert (linear["rmse"], linear["mae"], linear["r2"]) == (
        metrics[modeling.LINEAR]["rmse"], metrics[modeling.LINEAR]["mae"], metrics[modeling.LINEAR]["r2"]
    )
    for name in CHART_TABLES:
        assert spark.read.parquet(os.path.join(out, "charts", name)).count() > 0
    csv = read_csv(spark, os.path.join(out, "metrics"), run.metrics.drop("selected").schema)
    assert csv.count() == 2
    importance = spark.read.parquet(os.path.join(out, "feature_importance")).count()
    assert importance == (0 if run.best == modeling.LINEAR else len(run.encoder.feature_names()))
    bundle = load_bundle(spark, os.path.join(out, "bundle"))
    meta = bundle.metadata.first()
    assert meta["model_name"] == run.best
    assert [m["model"] for m in meta["metrics"]] == [modeling.LINEAR, modeling.FOREST]
    assert spark.table("retail_training.retail_sales").count() > 0

    again = train_sales_model(feed, out, forest_params=SMALL_FOREST)
    assert again.metrics.count() == 2
    assert read_csv(spark, os.path.join(out, "metrics"), run.metrics.drop("selected").schema).count() == 2
