"""Unit prices: orders priced far from usual, and what moved a category's sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import exact_sum, money

# Differences below this share of a limit are rounding errors.
ROUNDING = 1e-9


def price_outliers(complete: DataFrame, spread: float = 3.0) -> DataFrame:
    """Order rows whose unit price lies more than ``spread`` interquartile ranges
    outside the quartiles of their product, with the limits.

    ``complete`` are typed rows; those without a product, or without positive
    sales and quantity, have no unit price. Prices are counted per product and
    distinct price first, so a hot product costs a task its distinct prices.
    """
    priced = complete.filter("product_name is not null and sales > 0 and quantity > 0").withColumn(
        "unit_price", F.col("sales") / F.col("quantity")
    )
    counts = priced.groupBy("product_name", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    quartiles = counts.groupBy("product_name").agg(
        F.percentile("unit_price", F.array(F.lit(0.25), F.lit(0.75)), F.col("n")).alias("q")
    )
    low, high = F.col("q")[0], F.col("q")[1]
    limits = quartiles.select(
        "product_name",
        (low - spread * (high - low)).alias("low_limit"),
        (high + spread * (high - low)).alias("high_limit"),
        (high * ROUNDING).alias("margin"),
    )
    outside = (F.col("unit_price") < F.col("low_limit") - F.col("margin")) | (F.col("unit_price") > F.col("high_limit") + F.col("margin"))
    return (
        priced.join(limits, "product_name")
        .filter(outside)
        .select("order_id", "order_date", "product_name", "sales", "quantity", "unit_price", "low_limit", "high_limit")
    )


def sales_change_drivers(clean: DataFrame) -> DataFrame:
    """How units, prices and the mix of products changed each category's sales
    from one year to the next.

    volume_effect is what the change in units would have brought at last year's
    mean price, price_effect what new prices brought on products sold in both
    years, and mix_effect the rest. A category without sales in one of the two
    years counts as 0 there. Only sums per product and year are shuffled.
    """
    yearly = clean.groupBy("category", "product_name", "order_year").agg(exact_sum("sales").alias("s"), F.sum("quantity").alias("q"))
    # Every sum counts for its own year and, as the year before, for the next.
    turns = F.explode(F.array(F.lit(0), F.lit(1))).alias("later")
    turned = yearly.select("*", turns).select(
        "category",
        "product_name",
        (F.col("order_year") + F.col("later")).alias("order_year"),
        *[F.when(F.col("later") == k, F.col(c)).otherwise(0.0).alias(f"{c}{1 - k}") for c in "sq" for k in (0, 1)],
    )
    sums = [F.sum(c).alias(c) for c in ("s1", "s0", "q1", "q0")]
    products = turned.groupBy("category", "product_name", "order_year").agg(*sums)
    in_both = (F.col("q1") > 0) & (F.col("q0") > 0)
    price = F.when(in_both, F.col("s1") - F.expr("q1 * try_divide(s0, q0)")).otherwise(0.0)
    years = yearly.agg(F.min("order_year").alias("first"), F.max("order_year").alias("last"))
    volume = F.coalesce(F.expr("(q1 - q0) * try_divide(s0, q0)"), F.lit(0.0))
    return (
        products.groupBy("category", "order_year")
        .agg(*[exact_sum(c).alias(c) for c in ("s1", "s0")], *sums[2:], F.sum(price).alias("price"))
        .join(F.broadcast(years), F.expr("order_year > first and order_year <= last"))
        .select(
            "category",
            F.col("order_year").cast("int").alias("order_year"),
            money("s1").alias("sales"),
            money("s0").alias("previous_sales"),
            money(volume).alias("volume_effect"),
            money("price").alias("price_effect"),
            money(F.col("s1") - F.col("s0") - volume - F.col("price")).alias("mix_effect"),
        )
    )
