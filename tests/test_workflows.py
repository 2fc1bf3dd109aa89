"""Whole workflows on generated or hand-made feeds: the exploratory report
on a feed with valid dates, and held-out accuracy of the training job on a
generated sample."""

from __future__ import annotations

import datetime as dt
import os

from orderlens.plans.eda import eda_notebook_report
from orderlens.plans.training import train_sales_model
from orderlens.schema import ORDER_FEED_SCHEMA
from orderlens.sources import tables
from orderlens.sources.generator import generate_sample_orders

# Order rows made up for the test; all dates are valid.
ROWS = [
    ("R-1", "2024-01-05", "East", "Furniture", "Chairs", "Stool", "100.00", "10.00", "1"),
    ("R-1", "2024-01-05", "East", "Furniture", "Chairs", "Stool", "100.00", "10.00", "1"),
    ("R-2", "2024-03-20", "West", "Technology", "Phones", "Handset", "300.00", "NA", "2"),
    ("R-3", "2024-04-02", None, "Technology", "Phones", "Handset", "200.00", "20.00", "4"),
]


def test_eda_report_with_valid_dates(spark):
    t0 = dt.datetime(2024, 5, 1)
    feed = spark.createDataFrame([r + ("f.csv", t0) for r in ROWS], ORDER_FEED_SCHEMA)
    report = eda_notebook_report(feed).collect()
    sections = {r["section"] for r in report}
    assert {"preview", "profile", "describe", "missing", "duplicates", "light_cleaning",
            "monthly_sales_trend", "sales_by_region", "correlation_matrix"} <= sections
    status = [r["value"] for r in report if r["section"] == "light_cleaning"]
    assert status == ["ok"]
    trend = {r["item"]: float(r["value"]) for r in report if r["section"] == "monthly_sales_trend"}
    assert trend == {"2024-01-01": 100.0, "2024-02-01": 0.0, "2024-03-01": 300.0, "2024-04-01": 200.0}


def test_training_accuracy_on_generated_orders(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.001")
    sample = generate_sample_orders(
        spark, tables.read_product_catalog(spark, base), tables.read_region_factors(spark, base), rows=5000
    )
    from pyspark.sql import functions as F

    feed = sample.select(
        *[F.col(c).cast("string").alias(c) for c in sample.columns],
        F.lit("generated.csv").alias("source_file"),
        F.col("order_date").cast("timestamp").alias("received_at"),
    )
    run = train_sales_model(feed, os.path.join(scratch_dir, "model"), forest_params={"trees": 20, "depth": 8})
    r2 = {r["model"]: r["r2"] for r in run.metrics.collect()}
    assert r2["Linear Regression"] > 0.8
    assert r2["Random Forest Regressor"] > 0.8


def test_eda_report_notes_failed_light_cleaning(spark):
    t0 = dt.datetime(2024, 5, 1)
    # A made-up row with a malformed date.
    bad = ROWS + [("R-9", "31/12/2024", "East", "Furniture", "Chairs", "Stool", "5.00", "1.00", "1")]
    feed = spark.createDataFrame([r + ("f.csv", t0) for r in bad], ORDER_FEED_SCHEMA)
    report = eda_notebook_report(feed).collect()
    status = [r["value"] for r in report if r["section"] == "light_cleaning"]
    assert len(status) == 1 and status[0].startswith("failed:") and "31/12/2024" in status[0]
    assert "monthly_sales_trend" not in {r["section"] for r in report}
    assert {"preview", "profile", "describe", "missing", "duplicates"} <= {r["section"] for r in report}
