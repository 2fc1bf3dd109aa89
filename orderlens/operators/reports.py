"""Reports over order rows: the SQL reports on the stored order table, the
chart tables over clean orders and the dashboard figures over the raw feed.

All of them are grouped aggregates, planned by Spark as a partial aggregate
on each input partition, one shuffle of the partial results and a final
aggregate, so the shuffle carries one row per group per partition however
many rows a group has. Money is summed as exact decimals.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import exact_mean, exact_sum, money
from orderlens.functions.parsing import null_if_missing, parse_number

# ---------------------------------------------------------------------------
# SQL reports on the stored order table (decimal sales and profit)
# ---------------------------------------------------------------------------


def _total_by(orders: DataFrame, key: str) -> DataFrame:
    return (
        orders.groupBy(key)
        .agg(money(F.sum("sales")).alias("total_sales"))
        .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_first(key))
    )


def top_categories(orders: DataFrame) -> DataFrame:
    """Total sales per category (null is a group), largest first."""
    return _total_by(orders, "category")


def region_sales(orders: DataFrame) -> DataFrame:
    """Total sales per region (null is a group), largest first."""
    return _total_by(orders, "region")


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per 'yyyy-MM' month that occurs, in month order; no gap filling."""
    month = F.date_format("order_date", "yyyy-MM").alias("sales_month")
    return (
        orders.groupBy(month)
        .agg(money(F.sum("sales")).alias("monthly_revenue"))
        .orderBy(F.asc_nulls_first("sales_month"))
    )


def average_profit_by_category(orders: DataFrame) -> DataFrame:
    """Exact mean profit per category, rounded half up to cents, highest first."""
    mean = exact_mean(F.sum("profit"), F.count("profit"))
    return (
        orders.groupBy("category")
        .agg(money(mean).alias("average_profit"))
        .orderBy(F.desc_nulls_last("average_profit"), F.asc_nulls_first("category"))
    )


def top_products(orders: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` (product, category) pairs with the most sales.

    Sort plus limit is planned as a per-partition top-n and a final merge of
    n rows per partition, never a full sort.
    """
    return (
        orders.groupBy("product_name", "category")
        .agg(money(F.sum("sales")).alias("total_sales"))
        .orderBy(
            F.desc_nulls_last("total_sales"),
            F.asc_nulls_first("product_name"),
            F.asc_nulls_first("category"),
        )
        .limit(n)
    )


# ---------------------------------------------------------------------------
# Chart tables over clean orders (double sales and profit)
# ---------------------------------------------------------------------------


def _sum_by(clean: DataFrame, key: str, measure: str) -> DataFrame:
    return (
        clean.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(exact_sum(measure).cast("double").alias(measure))
    )


def sales_by_region(clean: DataFrame) -> DataFrame:
    """Total sales per non-null region."""
    return _sum_by(clean, "region", "sales")


def sales_by_category(clean: DataFrame) -> DataFrame:
    """Total sales per non-null category."""
    return _sum_by(clean, "category", "sales")


def profit_by_category(clean: DataFrame) -> DataFrame:
    """Total profit per non-null category, negatives included."""
    return _sum_by(clean, "category", "profit")


def monthly_sales_trend(clean: DataFrame) -> DataFrame:
    """Sales per calendar month from the first to the last month, empty months 0.

    The month calendar is generated from the bounds of the monthly totals and
    joined to them; both sides hold one row per month.
    """
    monthly = clean.groupBy(F.trunc("order_date", "month").alias("month_start")).agg(
        exact_sum("sales").alias("total")
    )
    calendar = monthly.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    return (
        calendar.join(monthly, "month_start", "left")
        .select("month_start", F.coalesce("total", F.lit(0)).cast("double").alias("sales"))
        .orderBy("month_start")
    )


CORRELATION_COLUMNS = ["sales", "profit", "quantity", "order_month", "order_year"]


def correlation_matrix(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pairwise Pearson correlation, one row per ordered pair.

    Each pair uses the rows where both values are present; the result is null
    for fewer than two such rows or a constant column. One aggregate over the
    rows keeps running means and cross products of all pairs, which merge
    between tasks, so a task sends a single row. Each unordered pair is computed
    once and written both ways, so the matrix is exactly symmetric.
    """
    columns = columns or CORRELATION_COLUMNS
    numbers = clean.select(*[F.col(c).cast("double").alias(c) for c in columns])
    figures = []
    for a, b in list(combinations(columns, 2)) + [(c, c) for c in columns]:
        # A column without spread has no correlation, not even with itself.
        spread = F.sqrt(F.regr_sxx(a, b)) * F.sqrt(F.regr_syy(a, b))
        r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.regr_sxy(a, b), spread)))
        r = F.when(spread > 0, F.lit(1.0) if a == b else r)
        figures += [F.struct(F.lit(x).alias("col_a"), F.lit(y).alias("col_b"), r.alias("corr")) for x, y in {(a, b), (b, a)}]
    return numbers.agg(F.array(*figures).alias("figures")).select(F.explode("figures").alias("e")).select("e.*")


def distinct_regions_categories(clean: DataFrame) -> DataFrame:
    """Distinct non-null regions and categories, each ranked in code-point order.

    The ranking window runs over the distinct values only, one partition per
    kind; the list of regions and categories is small by nature.
    """
    values = (
        clean.select(
            F.explode(
                F.array(
                    F.struct(F.lit("region").alias("kind"), F.col("region").alias("value")),
                    F.struct(F.lit("category").alias("kind"), F.col("category").alias("value")),
                )
            ).alias("e")
        )
        .select("e.*")
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("kind").orderBy("value")
    return values.withColumn("position", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------------------
# Dashboard over the raw feed
# ---------------------------------------------------------------------------


def sales_dashboard(feed: DataFrame) -> DataFrame:
    """Total sales, total profit, average order value, best category and region.

    Uses every raw row (repeats count) whose sales and profit both parse. One
    grouping-sets aggregate computes the per-category totals, the per-region
    totals and the grand total in a single shuffle; a final one-row aggregate
    picks the best keys (largest total, ties to the smallest name).
    """
    rows = feed.select(
        null_if_missing(F.col("category")).alias("category"),
        null_if_missing(F.col("region")).alias("region"),
        parse_number("sales").alias("sales"),
        parse_number("profit").alias("profit"),
    ).filter(F.col("sales").isNotNull() & F.col("profit").isNotNull())
    grouped = rows.groupingSets([["category"], ["region"], []], "category", "region").agg(
        F.grouping_id().alias("gid"),
        exact_sum("sales").alias("s"),
        exact_sum("profit").alias("p"),
        F.count(F.lit(1)).alias("n"),
    )
    return sales_dashboard_from_groups(grouped)


def sales_dashboard_from_groups(grouped: DataFrame) -> DataFrame:
    """The dashboard row from per-group totals (gid, category, region, s, p, n).

    gid is 1 for per-category rows, 2 for per-region rows and 3 for the
    grand total (the grouping id of the category and region columns).
    """
    # grouping_id bits: category is bit 1, region bit 0 (1 = aggregated away)
    by_category = (F.col("gid") == 1) & F.col("category").isNotNull()
    by_region = (F.col("gid") == 2) & F.col("region").isNotNull()
    total = F.col("gid") == 3

    def best(flag, key):
        return F.min_by(F.when(flag, F.col(key)), F.when(flag, F.struct((-F.col("s")).alias("k"), F.col(key))))

    summary = grouped.agg(
        F.max(F.when(total, F.col("s"))).alias("s"),
        F.max(F.when(total, F.col("p"))).alias("p"),
        F.max(F.when(total, F.col("n"))).alias("n"),
        best(by_category, "category").alias("best_category"),
        best(by_region, "region").alias("best_region"),
    )
    return summary.select(
        F.coalesce(money(F.col("s")), F.lit(0.0)).alias("total_sales"),
        F.coalesce(money(F.col("p")), F.lit(0.0)).alias("total_profit"),
        F.coalesce(money(exact_mean(F.col("s"), F.col("n"))), F.lit(0.0)).alias("average_order_value"),
        F.coalesce("best_category", F.lit("N/A")).alias("best_category"),
        F.coalesce("best_region", F.lit("N/A")).alias("best_region"),
    )


def category_profit_margin(clean: DataFrame) -> DataFrame:
    """Sales, profit and profit margin (profit / sales, 4 places) per
    non-null category of clean orders, from exact decimal totals."""
    totals = clean.filter(F.col("category").isNotNull()).groupBy("category").agg(
        exact_sum("sales").alias("s"), exact_sum("profit").alias("p")
    )
    return totals.select(
        "category",
        F.col("s").cast("double").alias("sales"),
        F.col("p").cast("double").alias("profit"),
        F.round(F.try_divide(F.col("p"), F.col("s")), 4).cast("double").alias("margin"),
    )


def top_products_by_region(clean: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` products with the most sales in each non-null region.

    Sales are first totalled per (region, product) with map-side combine, so
    the ranking window only sees one row per pair, never the order rows of a
    hot region. Ties go to the smaller product name; null names rank last.
    """
    totals = clean.filter(F.col("region").isNotNull()).groupBy("region", "product_name").agg(
        exact_sum("sales").alias("s")
    )
    w = Window.partitionBy("region").orderBy(F.desc("s"), F.asc_nulls_last("product_name"))
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("region", "rank", "product_name", F.col("s").cast("double").alias("sales"))
    )


def best_group(rows: DataFrame, key: str, measure: str = "sales") -> DataFrame:
    """The non-null ``key`` value with the largest exact total of ``measure``,
    a tie going to the smallest value in code-point order; one row, with
    null when no row has a key. Totals per key are a grouped aggregate, and
    the pick is a one-row ``min_by`` over (-total, key)."""
    totals = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(exact_sum(measure).alias("total"))
    return totals.agg(
        F.min_by(key, F.struct((-F.col("total")).alias("k"), F.col(key))).alias(key),
        F.max("total").cast("double").alias("total"),
    )


def stored_table_reports(orders: DataFrame) -> DataFrame:
    """All rows of the five SQL reports on the stored order table, stacked:
    (report, position, label, category, amount), position from 1 in each
    report's own order."""
    none = F.lit(None).cast("string")
    reports = {
        "top_categories": (top_categories(orders), "category", none, "total_sales"),
        "monthly_revenue": (monthly_revenue(orders), "sales_month", none, "monthly_revenue"),
        "region_sales": (region_sales(orders), "region", none, "total_sales"),
        "average_profit_by_category": (average_profit_by_category(orders), "category", none, "average_profit"),
        "top_products": (top_products(orders), "product_name", F.col("category"), "total_sales"),
    }
    stacked = [
        rows.select(F.lit(name).alias("report"), F.col(label).alias("label"), category.alias("category"), F.col(amount).alias("amount"))
        for name, (rows, label, category, amount) in reports.items()
    ]
    # Months stand in calendar order, everything else by amount.
    by_amount = F.when(F.col("report") != "monthly_revenue", F.col("amount"))
    order = Window.partitionBy("report").orderBy(by_amount.desc_nulls_last(), F.asc_nulls_first("label"), F.asc_nulls_first("category"))
    return reduce(DataFrame.unionByName, stacked).select(
        "report", F.row_number().over(order).alias("position"), "label", "category", "amount"
    )


NO_ORDERS = (0.0, 0.0, 0.0, "N/A", "N/A")
NO_MODEL = "Model not trained"


def home_page_data(feed: DataFrame | None, bundle: DataFrame | None, catalog: DataFrame, factors: DataFrame) -> DataFrame:
    """One row with all the home page shows: the dashboard figures of ``feed``,
    and name, metrics, regions and categories of the saved model's metadata.

    Without a feed the figures are 0 and 'N/A'. Without a bundle the choices
    offered are the regions of ``factors`` and the categories of ``catalog``.
    """
    spark = catalog.sparkSession
    figures = "total_sales double, total_profit double, average_order_value double, best_category string, best_region string"
    numbers = spark.createDataFrame([NO_ORDERS], figures) if feed is None else sales_dashboard(feed)
    if bundle is None:
        regions = factors.agg(F.array_sort(F.collect_set("region"))).first()[0]
        categories = catalog.agg(F.array_sort(F.collect_set("category"))).first()[0]
        model = (NO_MODEL, [], regions, categories)
    else:
        model = tuple(bundle.select("model_name", "metrics", "regions", "categories").first())
    figures_row = tuple(numbers.first())
    return spark.createDataFrame(
        [figures_row + model],
        f"{figures}, model_name string, metrics array<struct<model:string,rmse:double,mae:double,r2:double>>, "
        "regions array<string>, categories array<string>",
    )
