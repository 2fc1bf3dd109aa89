"""The exploratory report over a raw order feed, as one long table.

It gathers what an analyst looks at first: a preview, the column profile,
numeric summaries, missing and duplicate counts, the outcome of the light
cleaning (which refuses feeds with malformed dates) and, when that cleaning
succeeds, the chart tables over the lightly cleaned rows. Every section is
a small aggregate; the sections are stacked as
(section, item, metric, value) rows with values as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators import profiling, reports
from orderlens.operators.cleaning import MalformedDateError, clean_orders_for_eda

REPORT_SCHEMA = "section string, item string, metric string, value string"


def _long(df: DataFrame, section: str, item_col: str | None, metrics: list[str]) -> DataFrame:
    item = F.col(item_col).cast("string") if item_col else F.lit(None).cast("string")
    return df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(section).alias("section"),
                        item.alias("item"),
                        F.lit(m).alias("metric"),
                        F.col(m).cast("string").alias("value"),
                    )
                    for m in metrics
                ]
            )
        ).alias("r")
    ).select("r.*")


def eda_notebook_report(feed: DataFrame) -> DataFrame:
    """Preview, profile, summaries, counts, light cleaning and chart tables."""
    spark = feed.sparkSession
    parts = [
        _long(
            profiling.preview_orders(feed).select(
                F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in feed.columns]).alias("row_text"),
                F.col("received_at").cast("string").alias("received"),
            ),
            "preview",
            "received",
            ["row_text"],
        ),
        _long(profiling.column_profile(feed), "profile", "column_name", ["data_type", "non_null", "row_count"]),
        _long(
            profiling.describe_numeric_columns(feed),
            "describe",
            "column_name",
            ["count", "mean", "std", "min", "p25", "p50", "p75", "max"],
        ),
        _long(profiling.null_counts(feed), "missing", "column_name", ["missing"]),
        _long(profiling.duplicate_row_count(feed), "duplicates", None, ["duplicate_rows"]),
    ]
    try:
        light = clean_orders_for_eda(feed)
        status = spark.createDataFrame([("light_cleaning", None, "status", "ok")], REPORT_SCHEMA)
        parts += [
            status,
            _long(reports.monthly_sales_trend(light), "monthly_sales_trend", "month_start", ["sales"]),
            _long(reports.sales_by_region(light), "sales_by_region", "region", ["sales"]),
            _long(reports.sales_by_category(light), "sales_by_category", "category", ["sales"]),
            _long(
                reports.correlation_matrix(light).select(
                    F.concat_ws(" ~ ", "col_a", "col_b").alias("pair"), "corr"
                ),
                "correlation_matrix",
                "pair",
                ["corr"],
            ),
        ]
    except MalformedDateError as err:
        parts.append(
            spark.createDataFrame([("light_cleaning", None, "status", f"failed: {err}")], REPORT_SCHEMA)
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
