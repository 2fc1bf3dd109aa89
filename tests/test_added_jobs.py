"""Standard labels, forecasts, home page data, reports on the loaded table,
training from CSV, backtests and current orders."""

from __future__ import annotations

import os
import shutil
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from orderlens.operators import reports
from orderlens.operators.forecast import sales_forecast_by_category
from orderlens.operators.labels import standard_labels
from orderlens.operators.modeling import LINEAR
from orderlens.operators.cleaning_sql import CLEAN_ORDERS_FOR_EDA_SQL
from orderlens.plans import backtest, jobs

SMALL_FOREST = {"trees": 2, "depth": 2}


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_light_cleaning_matches_reference_sql(spark, small):
    assert_same_rows(jobs.run_clean_orders_for_eda(spark, small), duck(CLEAN_ORDERS_FOR_EDA_SQL, small))


def test_label_variants_share_the_most_frequent_spelling(spark):
    rows = [("East", "a"), ("East", "A"), (" east\t", None), ("EAST", "b c"), ("West", "b  c")]
    found = {(r["kind"], r["value"]): r["standard_value"] for r in standard_labels(spark.createDataFrame(rows, "region string, category string")).collect()}
    assert found == {
        ("region", "East"): "East", ("region", " east\t"): "East", ("region", "EAST"): "East", ("region", "West"): "West",
        ("category", "a"): "A", ("category", "A"): "A", ("category", "b c"): "b c", ("category", "b  c"): "b  c",
    }


def test_standard_labels_keep_every_order(spark, small, scratch_dir):
    labels = jobs.run_standardize_order_labels(spark, small, scratch_dir)
    clean, written = jobs.run_clean_orders(spark, small), spark.read.parquet(os.path.join(scratch_dir, "orders"))
    assert_same_rows(written.drop("region", "category"), clean.drop("region", "category"))
    assert {r[0] for r in written.select("region").distinct().collect()} <= {r[0] for r in labels.select("standard_value").collect()}


def test_forecast_equals_least_squares(spark, small):
    clean = jobs.run_clean_orders(spark, small).select("category", "order_date", "sales").toPandas()
    found = {(r["category"], r["month_start"]): r["forecast"] for r in jobs.run_sales_forecast_by_category(spark, small).collect()}
    number = np.array([d.year * 12 + d.month - 1 for d in clean["order_date"]])
    months = np.arange(number.min(), number.max() + 13)
    design = np.column_stack([months, *[months % 12 == m for m in range(12)]]).astype(float)
    known = months <= number.max()
    assert len(found) == 12 * clean["category"].nunique()
    for category in clean["category"].unique():
        here = (clean["category"] == category).to_numpy()
        series = np.bincount(number[here] - months[0], clean["sales"][here], minlength=known.sum())
        fitted = design[~known] @ np.linalg.lstsq(design[known], series, rcond=None)[0]
        ours = [v for (c, _), v in sorted(found.items()) if c == category]
        assert np.allclose(ours, np.maximum(fitted, 0), atol=1e-4)


def test_a_year_of_orders_gives_no_forecast(spark):
    rows = spark.sql("select 'c' category, explode(sequence(date'2024-01-05', date'2024-12-05', interval 1 month)) order_date, 1.0D sales")
    assert sales_forecast_by_category(rows).count() == 0


def test_home_page_defaults_are_independent(spark, small, scratch_dir):
    for table in ("product_catalog", "region_factors"):
        shutil.copy(os.path.join(small, f"{table}.parquet"), scratch_dir)
    row = jobs.run_home_page_data(spark, scratch_dir).first()
    assert tuple(row[:7]) == (0.0, 0.0, 0.0, "N/A", "N/A", reports.NO_MODEL, [])
    assert len(row["regions"]) == 5 and row["categories"] == sorted(row["categories"])
    shutil.copy(os.path.join(small, "order_feed.parquet"), scratch_dir)
    row = jobs.run_home_page_data(spark, scratch_dir, os.path.join(scratch_dir, "no-bundle")).first()
    assert row["total_sales"] > 0 and row["model_name"] == reports.NO_MODEL


def test_reports_read_the_loaded_table(spark, small):
    found = jobs.run_report_loaded_sales(spark, small).collect()
    stored = jobs.run_load_sales_table(spark, small)
    for name in ("top_categories", "monthly_revenue", "region_sales", "average_profit_by_category", "top_products"):
        rows = sorted((r for r in found if r["report"] == name), key=lambda r: r["position"])
        expected = getattr(reports, name)(stored).collect()
        assert [(r["label"], r["amount"]) for r in rows] == [(r[0], r[-1]) for r in expected]


def test_training_from_csv(spark, small, scratch_dir):
    for table in ("product_catalog", "region_factors"):
        shutil.copy(os.path.join(small, f"{table}.parquet"), scratch_dir)
    first = jobs.run_train_from_csv_export(spark, scratch_dir, forest_params=SMALL_FOREST)
    assert os.path.exists(os.path.join(scratch_dir, "order_export.csv"))
    again = jobs.run_train_from_csv_export(spark, scratch_dir, forest_params=SMALL_FOREST)
    assert_same_rows(first.filter(F.col("model") == LINEAR).drop("selected"), again.filter(F.col("model") == LINEAR).drop("selected"))
    assert jobs.run_train_from_csv_export(spark, small, forest_params=SMALL_FOREST).filter("selected").count() == 1


def test_backtest_years_run_side_by_side(spark, monkeypatch):
    both, fit_encoder = threading.Barrier(2, timeout=60), backtest.fit_encoder

    def fit_when_both_are_there(train):
        both.wait()
        return fit_encoder(train)

    monkeypatch.setattr(backtest, "fit_encoder", fit_when_both_are_there)
    clean = spark.range(90).selectExpr(
        "cast(2021 + id % 3 as int) order_year", "cast(1 + id % 12 as int) order_month", "'North' region", "'Paper' category",
        "string(id) order_id", "double(id % 7 + 1) quantity", "double(id % 5) profit", "double(3 * id + 1) sales",
    )
    rows = backtest.backtest_sales_models(clean, SMALL_FOREST).collect()
    assert [(r["test_year"], r["train_rows"], r["test_rows"]) for r in rows] == [(2022, 30, 30)] * 2 + [(2023, 60, 30)] * 2


def test_backtest_counts_rows_of_earlier_years(spark, small):
    years = {r["order_year"]: r["count"] for r in jobs.run_clean_orders(spark, small).groupBy("order_year").count().collect()}
    rows = jobs.run_backtest_sales_models(spark, small, forest_params=SMALL_FOREST).collect()
    assert len(rows) == 2 * (len(years) - 1)
    for r in rows:
        assert r["train_rows"] == sum(n for y, n in years.items() if y < r["test_year"])
        assert r["test_rows"] + r["unseen_rows"] == years[r["test_year"]]
