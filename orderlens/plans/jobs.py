"""Runnable jobs over a folder of order tables.

Each ``run_*`` function takes a session and the folder that holds the tables
(``order_feed.parquet``, ``stored_orders.parquet`` and so on), reads what it
needs and returns the job's result as a DataFrame. Jobs that also write
outputs (quarantine tables, exports, the model bundle, the database table)
write them under ``out_dir``; when none is given they use a new folder
under the session's checkpoint folder, which a cluster points at shared
storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import cleaning, profiling, reports
from orderlens.operators.bootstrap import bootstrap_group_totals
from orderlens.operators import modeling
from orderlens.operators.forecast import sales_forecast_by_category
from orderlens.operators.labels import standard_labels, with_standard_labels
from orderlens.operators.scoring import score_requests, validate_score_requests
from orderlens.operators.prices import price_outliers, sales_change_drivers
from orderlens.plans.backtest import backtest_sales_models
from orderlens.plans.training import TrainingRun, train_sales_model
from orderlens.session import partitions_by_size, scratch_path, work_table
from orderlens.sources import tables
from orderlens.sources.bundle import load_bundle, require_bundle
from orderlens.sources.csv_lines import ingest_csv_files
from orderlens.sources.exports import (
    export_orders_csv,
    load_or_generate_orders,
    load_sales_table,
    path_exists,
    read_sales_table,
)
from orderlens.sources.generator import generate_sample_orders


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir if out_dir else scratch_path(spark, name)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_order_feed(spark, tables_dir)


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_stored_orders(spark, tables_dir)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_orders(_feed(spark, tables_dir))


# --- cleaning --------------------------------------------------------------


def run_drop_duplicate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = _feed(spark, tables_dir)
    with partitions_by_size(feed):
        return work_table(cleaning.drop_duplicate_orders(feed), "distinct-orders")


def run_parse_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.parse_order_dates(_feed(spark, tables_dir))


def run_check_order_dates_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strict date report (rows with malformed dates); see also
    ``cleaning.require_valid_order_dates``, which fails on any."""
    return cleaning.check_order_dates_strict(_feed(spark, tables_dir))


def run_coerce_order_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.coerce_order_numbers(_feed(spark, tables_dir))


def run_drop_incomplete_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.complete_orders(_feed(spark, tables_dir))


def run_fill_text_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.fill_text_modes(cleaning.complete_orders(_feed(spark, tables_dir)))


def run_fill_numeric_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.fill_numeric_medians(cleaning.complete_orders(_feed(spark, tables_dir)))


def run_clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir)


def run_clean_orders_for_eda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Light cleaning of the checked feed; fails with ``MalformedDateError``
    when that holds a malformed date."""
    return cleaning.clean_orders_for_eda(tables.read_checked_feed(spark, tables_dir))


def run_model_input_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    return clean.select(
        "region", "category", "quantity", "profit",
        F.col("order_month").cast("double").alias("order_month"), "sales",
    )


def run_cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(_feed(spark, tables_dir))


def run_quarantine_rejected_orders(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the rejected feed rows with their reason and return them."""
    path = _out(spark, out_dir, "quarantine")
    feed = _feed(spark, tables_dir)
    with partitions_by_size(feed):
        cleaning.quarantine_rejected_orders(feed).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose unit price is far from their product's usual price."""
    return price_outliers(cleaning.complete_orders(_feed(spark, tables_dir)))


def run_sales_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, prices and product mix behind each category's change in sales."""
    clean = _clean(spark, tables_dir)
    return sales_change_drivers(with_standard_labels(clean, standard_labels(clean)))


def run_standardize_order_labels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Standard spelling of every region and category; the clean orders in
    standard spelling are written under ``out_dir``/orders."""
    clean = _clean(spark, tables_dir)
    out = _out(spark, out_dir, "standard-labels")
    standard_labels(clean).write.mode("overwrite").parquet(os.path.join(out, "labels"))
    labels = spark.read.parquet(os.path.join(out, "labels"))
    with_standard_labels(clean, labels).write.mode("overwrite").parquet(os.path.join(out, "orders"))
    return labels


def run_eda_notebook_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from orderlens.plans.eda import eda_notebook_report

    return eda_notebook_report(_feed(spark, tables_dir))


# --- profiling -------------------------------------------------------------


def run_preview_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.preview_orders(_feed(spark, tables_dir))


def run_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.column_profile(_feed(spark, tables_dir))


def run_describe_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.describe_numeric_columns(_feed(spark, tables_dir))


def run_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.null_counts(_feed(spark, tables_dir))


def run_duplicate_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = _feed(spark, tables_dir)
    with partitions_by_size(feed):
        return work_table(profiling.duplicate_row_count(feed), "duplicate-count")


def run_late_order_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.late_order_arrivals(_feed(spark, tables_dir))


def run_approx_numeric_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_numeric_quartiles(_feed(spark, tables_dir))


# --- chart tables and dashboard ----------------------------------------------


def run_distinct_regions_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_regions_categories(_clean(spark, tables_dir))


def run_monthly_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_sales_trend(_clean(spark, tables_dir))


def run_sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_by_region(_clean(spark, tables_dir))


def run_sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_by_category(_clean(spark, tables_dir))


def run_profit_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.profit_by_category(_clean(spark, tables_dir))


def run_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.correlation_matrix(_clean(spark, tables_dir))


def run_bootstrap_group_totals(spark: SparkSession, tables_dir: str, key: str = "region") -> DataFrame:
    return bootstrap_group_totals(_clean(spark, tables_dir), key=key)


def run_category_profit_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_profit_margin(_clean(spark, tables_dir))


def run_top_products_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products_by_region(_clean(spark, tables_dir))


def run_bootstrap_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bootstrap_group_totals(_clean(spark, tables_dir), key="category")


def run_sales_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_dashboard(_feed(spark, tables_dir))


def run_sales_forecast_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_forecast_by_category(_clean(spark, tables_dir))


def run_home_page_data(spark: SparkSession, tables_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Figures of the folder's feed and the saved model, each with defaults when
    absent. Without a ``bundle_path`` the model is the one trained on the feed."""
    feed = _feed(spark, tables_dir) if path_exists(spark, tables.table_path(tables_dir, "order_feed")) else None
    if bundle_path is None and feed is not None:
        bundle_path = trained_run(spark, tables_dir).bundle_path
    bundle = load_bundle(spark, bundle_path) if bundle_path else None
    catalog, factors = tables.read_product_catalog(spark, tables_dir), tables.read_region_factors(spark, tables_dir)
    return reports.home_page_data(feed, bundle.metadata if bundle else None, catalog, factors)


# --- SQL reports on the stored order table -----------------------------------


def run_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_categories(_stored(spark, tables_dir))


def run_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_revenue(_stored(spark, tables_dir))


def run_region_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.region_sales(_stored(spark, tables_dir))


def run_average_profit_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.average_profit_by_category(_stored(spark, tables_dir))


def run_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products(_stored(spark, tables_dir))


# --- sources and sinks --------------------------------------------------------


def run_generate_sample_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return generate_sample_orders(
        spark, tables.read_product_catalog(spark, tables_dir), tables.read_region_factors(spark, tables_dir)
    )


def run_load_or_generate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order export of the folder (its ``order_feed``) as nine text fields."""
    return load_or_generate_orders(
        spark,
        tables.table_path(tables_dir, "order_feed"),
        tables.read_product_catalog(spark, tables_dir),
        tables.read_region_factors(spark, tables_dir),
    )


def run_ingest_csv_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    quarantine = os.path.join(_out(spark, out_dir, "csv-ingest"), "quarantine")
    return ingest_csv_files(tables.read_feed_lines(spark, tables_dir), quarantine)


def run_export_orders_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    path = os.path.join(_out(spark, out_dir, "export"), "orders_csv")
    return export_orders_csv(_clean(spark, tables_dir), path)


def run_load_sales_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    location = os.path.join(_out(spark, out_dir, "warehouse"), "warehouse")
    return load_sales_table(_clean(spark, tables_dir), location=location)


def run_report_loaded_sales(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the clean orders into the stored table, then report on that table."""
    run_load_sales_table(spark, tables_dir, out_dir)
    return reports.stored_table_reports(read_sales_table(spark))


# --- modelling ------------------------------------------------------------------

# Training runs of this process by the feed files they saw, so that jobs which
# read one run's outputs share it until the feed changes.
_RUNS: dict[tuple, TrainingRun] = {}


def _feed_version(spark: SparkSession, tables_dir: str) -> tuple:
    """Application, and name, size and time of every file of the order feed."""
    path = spark._jvm.org.apache.hadoop.fs.Path(tables.table_path(tables_dir, "order_feed"))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return (spark.sparkContext.applicationId, *sorted(found))


def trained_run(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, again: bool = False
) -> TrainingRun:
    """The training run over the folder's feed; ``again`` trains in any case."""
    key = _feed_version(spark, tables_dir)
    if out_dir is None and not again and key in _RUNS:
        return _RUNS[key]
    run = train_sales_model(_feed(spark, tables_dir), _out(spark, out_dir, "training"))
    _RUNS[key] = run
    return run


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.holdout_split(_clean(spark, tables_dir))


def run_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _split(spark, tables_dir)


def run_fit_feature_imputers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.fit_feature_imputers(_split(spark, tables_dir).filter(~F.col("is_test")))


def run_one_hot_region_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.one_hot_region_category(_split(spark, tables_dir).filter(~F.col("is_test")))


def run_assemble_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = _split(spark, tables_dir)
    encoder = modeling.fit_encoder(split.filter(~F.col("is_test")))
    return modeling.assemble_feature_vectors(split, encoder)


def run_train_sales_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trained_run(spark, tables_dir, again=True).metrics


def run_train_from_csv_export(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, forest_params: dict | None = None
) -> DataFrame:
    """Train on the folder's raw CSV lines. Without any, train on its CSV export
    ``order_export.csv``, which is generated first when that is absent too."""
    out = _out(spark, out_dir, "csv-training")
    if path_exists(spark, tables.table_path(tables_dir, "feed_lines")):
        orders = ingest_csv_files(tables.read_feed_lines(spark, tables_dir), os.path.join(out, "quarantine"))
    else:
        catalog, factors = tables.read_product_catalog(spark, tables_dir), tables.read_region_factors(spark, tables_dir)
        orders = load_or_generate_orders(spark, os.path.join(tables_dir, "order_export.csv"), catalog, factors, quarantine_path=os.path.join(out, "quarantine"))
    return train_sales_model(orders, out, forest_params).metrics


def run_backtest_sales_models(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, forest_params: dict | None = None
) -> DataFrame:
    path = os.path.join(_out(spark, out_dir, "backtest"), "clean_orders")
    _clean(spark, tables_dir).write.mode("overwrite").parquet(path)
    return backtest_sales_models(spark.read.parquet(path), forest_params)


def _linear_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows with the prediction of the linear model, the only one fitted."""
    path = scratch_path(spark, "linear-rows")
    _split(spark, tables_dir).write.parquet(path)
    split = spark.read.parquet(path)
    train = split.filter(~F.col("is_test"))
    model = modeling.fit_model(train, modeling.fit_encoder(train), modeling.LINEAR)
    return modeling.predict(model, split.filter(F.col("is_test")))


def run_fit_linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _linear_predictions(spark, tables_dir).select("order_id", "sales", "prediction")


def run_fit_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trained_run(spark, tables_dir).test_predictions[modeling.FOREST].select(
        "order_id", "sales", "prediction"
    )


def run_regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.regression_metrics(_linear_predictions(spark, tables_dir), modeling.LINEAR)


def run_forest_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = trained_run(spark, tables_dir)
    return modeling.feature_importance(run.models[run.best], run.encoder, spark)


def run_top_ten_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.top_features(run_forest_feature_importance(spark, tables_dir), 10)


def run_save_model_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trained_run(spark, tables_dir).metadata


def run_validate_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_score_requests(tables.read_score_requests(spark, tables_dir))


def run_predict_order_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every request with the bundle trained on the folder's feed."""
    bundle = require_bundle(spark, trained_run(spark, tables_dir).bundle_path)
    return score_requests(tables.read_score_requests(spark, tables_dir), bundle)
