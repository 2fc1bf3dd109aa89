"""Monthly sales forecast per category: a common slope and one level per
calendar month, fitted by least squares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import exact_sum


def sales_forecast_by_category(clean: DataFrame, months: int = 12) -> DataFrame:
    """(category, month_start, forecast) for the ``months`` months after the
    last order, floored at 0.

    Months without sales count as 0. Fewer than 13 months of orders don't
    determine the fit and give no row. With one level per calendar month, the
    slope follows from the deviations from each calendar month's means, so the
    fit is a few aggregates over one row per category and month.
    """
    schema = "category string, month_start date, forecast double"
    month = F.trunc("order_date", "month")
    first, last = clean.agg(F.min(month), F.max(month)).first()
    if first is None or (last.year - first.year) * 12 + last.month - first.month < 12:
        return clean.sparkSession.createDataFrame([], schema)
    sales = clean.filter(F.col("category").isNotNull()).groupBy("category", month.alias("month_start")).agg(exact_sum("sales").alias("sales"))
    each_month = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month")))
    number = F.months_between("month_start", F.lit(first))
    series = (
        sales.select("category").distinct().withColumn("month_start", each_month)
        .join(sales, ["category", "month_start"], "left")
        .select("category", F.month("month_start").alias("season"), number.alias("t"), F.coalesce("sales", F.lit(0.0)).alias("y"))
    )
    season = Window.partitionBy("category", "season")
    gap_t, gap_y = F.col("t") - F.avg("t").over(season), F.col("y") - F.avg("y").over(season)
    slopes = (
        series.select("category", gap_t.alias("gap_t"), gap_y.alias("gap_y"))
        .groupBy("category")
        .agg((F.sum(F.col("gap_t") * F.col("gap_y")) / F.sum(F.col("gap_t") * F.col("gap_t"))).alias("slope"))
    )
    levels = series.groupBy("category", "season").agg(F.avg("t").alias("mean_t"), F.avg("y").alias("mean_y"))
    ahead = F.explode(F.transform(F.sequence(F.lit(1), F.lit(months)), lambda k: F.add_months(F.lit(last), k)))
    fitted = F.col("mean_y") + F.col("slope") * (number - F.col("mean_t"))
    return (
        slopes.withColumn("month_start", ahead)
        .withColumn("season", F.month("month_start"))
        .join(levels, ["category", "season"])
        .select("category", "month_start", F.greatest(fitted, F.lit(0.0)).alias("forecast"))
    )
