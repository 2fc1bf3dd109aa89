"""The training job: clean the feed, write chart tables, fit a linear and a
forest regressor for sales, compare them on held-out rows and save the
better one with its metadata.

Clean rows are written once with the run because several outputs read them;
every output is written with overwrite, so a rerun after a stop replaces
everything it wrote before.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators import reports
from orderlens.operators.cleaning import clean_orders
from orderlens.operators.modeling import (
    FOREST,
    LINEAR,
    FeatureEncoder,
    feature_importance,
    fit_encoder,
    fit_model,
    holdout_split,
    predict,
    regression_metrics,
    select_best,
)
from orderlens.sources.bundle import save_bundle
from orderlens.sources.exports import load_sales_table, write_csv, write_sales_table_jdbc

CHART_TABLES = {
    "monthly_sales_trend": reports.monthly_sales_trend,
    "sales_by_region": reports.sales_by_region,
    "sales_by_category": reports.sales_by_category,
    "profit_by_category": reports.profit_by_category,
    "correlation_matrix": reports.correlation_matrix,
}

METRICS_SCHEMA = "model string, rmse double, mae double, r2 double, selected boolean"


@dataclass
class TrainingRun:
    """What a training run produced and where it wrote it."""

    out_dir: str
    metrics: DataFrame
    best: str
    encoder: FeatureEncoder
    models: dict
    test_predictions: dict
    metadata: DataFrame

    @property
    def bundle_path(self) -> str:
        return bundle_path(self.out_dir)


def bundle_path(out_dir: str) -> str:
    return os.path.join(out_dir, "bundle")


def train_sales_model(
    feed: DataFrame,
    out_dir: str,
    forest_params: dict | None = None,
    database: str | None = None,
    table_location: str | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: dict[str, str] | None = None,
) -> TrainingRun:
    """Run the whole training job on the raw ``feed``, writing under ``out_dir``.

    Outputs: ``charts/<name>`` (Parquet chart tables), ``bundle/`` (model,
    encoder, metadata), ``metrics/`` (header CSV), ``feature_importance/``
    (empty unless the forest is selected) and, when ``database`` is given,
    the typed order table in the catalog; when ``jdbc_url`` is given, the same
    table is replaced in that database over JDBC.
    """
    spark = feed.sparkSession
    # Every output reads the same rows: one written copy serves them all, and a
    # later run never sees it.
    split_path = os.path.join(out_dir, "model_rows")
    holdout_split(clean_orders(feed)).write.mode("overwrite").parquet(split_path)
    split = spark.read.parquet(split_path)
    clean = split.drop("is_test")

    for name, build in CHART_TABLES.items():
        build(clean).write.mode("overwrite").parquet(os.path.join(out_dir, "charts", name))

    train = split.filter(~F.col("is_test"))
    test = split.filter(F.col("is_test"))
    encoder = fit_encoder(train)

    results, models, predictions = [], {}, {}
    for name in (LINEAR, FOREST):
        model = fit_model(train, encoder, name, forest_params)
        scored = predict(model, test)
        row = regression_metrics(scored, name).first()
        results.append({"model": name, "rmse": row["rmse"], "mae": row["mae"], "r2": row["r2"]})
        models[name] = model
        predictions[name] = scored
    best = select_best(results)

    values = reports.distinct_regions_categories(clean).collect()
    regions = [r["value"] for r in sorted((r for r in values if r["kind"] == "region"), key=lambda r: r["position"])]
    categories = [r["value"] for r in sorted((r for r in values if r["kind"] == "category"), key=lambda r: r["position"])]
    metadata = save_bundle(
        spark, bundle_path(out_dir), best, models[best], encoder, results, regions, categories
    )

    metrics = spark.createDataFrame(
        [(m["model"], m["rmse"], m["mae"], m["r2"], m["model"] == best) for m in results], METRICS_SCHEMA
    )
    write_csv(metrics.drop("selected").coalesce(1), os.path.join(out_dir, "metrics"))
    feature_importance(models[best], encoder, spark).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(out_dir, "feature_importance")
    )
    if database:
        load_sales_table(clean, database=database, location=table_location)
    if jdbc_url:
        write_sales_table_jdbc(clean, jdbc_url, properties=jdbc_properties)

    return TrainingRun(
        out_dir=out_dir,
        metrics=metrics,
        best=best,
        encoder=encoder,
        models=models,
        test_predictions=predictions,
        metadata=metadata,
    )
