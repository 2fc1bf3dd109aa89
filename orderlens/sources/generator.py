"""A seeded synthetic raw order table, for runs without real data.

Every random draw is a hash of (seed, order number, draw name) turned into
a uniform number, so each row depends only on its own number: the table is
the same on any partitioning and any number of executors, and a lost task
recomputes exactly the same rows. Normal noise uses the Box-Muller form.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FIRST_DAY = "2022-01-01"
DAYS = 1461  # 2022-01-01 to 2025-12-31 inclusive
SEASON_MONTHS = [10, 11, 12]  # October to December sell more
SEASON_UPLIFT = 1.18
SALES_NOISE_SD = 18.0
PROFIT_NOISE_SD = 8.0
SALES_FLOOR = 12.0


def uniform(seed: int, name: str, idx: Column | None = None) -> Column:
    """A uniform number in [0, 1) from (seed, row number, draw name)."""
    idx = F.col("i") if idx is None else idx
    h = F.xxhash64(F.lit(seed), idx, F.lit(name))
    return F.shiftrightunsigned(h, 11).cast("double") / float(2**53)


def normal(seed: int, name: str) -> Column:
    """A standard normal number (Box-Muller over two uniforms)."""
    u1 = F.lit(1.0) - uniform(seed, name + ":1")
    u2 = uniform(seed, name + ":2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def _pick(orders: DataFrame, seed: int, name: str, k: int) -> list[int]:
    """Numbers of ``k`` orders chosen by hash; a top-k of k rows."""
    ranked = orders.select("i").orderBy(F.xxhash64(F.lit(seed), F.col("i"), F.lit(name)), "i").limit(k)
    return [r["i"] for r in ranked.collect()]


def generate_sample_orders(
    spark: SparkSession,
    catalog: DataFrame,
    factors: DataFrame,
    rows: int = 320,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """Raw order rows with planted gaps and repeats: R + 3 rows.

    Region follows the order shares of ``factors``; the product is uniform
    over ``catalog``; sales and profit follow prices, margins, the regional
    price factor, the autumn uplift and normal noise. Profit is then null in
    3 orders, region in 2 and category in 1, and 3 orders appear twice.
    """
    # The region table is a handful of rows; the shares become one CASE
    # expression and the factors a literal map.
    regions = sorted(factors.select("region", "price_factor", "order_share").collect(), key=lambda r: r["region"])
    u_region = uniform(seed, "region")
    region = None
    cumulative = 0.0
    for r in regions[:-1]:
        cumulative += r["order_share"]
        region = (F.when(u_region < cumulative, F.lit(r["region"])) if region is None
                  else region.when(u_region < cumulative, F.lit(r["region"])))
    last = F.lit(regions[-1]["region"])
    region = last if region is None else region.otherwise(last)
    factor = F.create_map(*[x for r in regions for x in (F.lit(r["region"]), F.lit(r["price_factor"]))])

    products = catalog.select(
        "product_name", "sub_category", "category", "base_price", "margin_low", "margin_high",
        (F.row_number().over(Window.orderBy("product_id")) - 1).alias("product_idx"),
    )
    n_products = products.count()

    orders = spark.range(1, rows + 1, numPartitions=partitions).withColumnRenamed("id", "i")
    drawn = orders.select(
        "i",
        F.format_string("ORD-%04d", F.col("i")).alias("order_id"),
        F.date_add(F.lit(FIRST_DAY).cast("date"), F.floor(uniform(seed, "date") * DAYS).cast("int")).alias("order_date"),
        region.alias("region"),
        F.floor(uniform(seed, "product") * n_products).cast("int").alias("product_idx"),
        (F.floor(uniform(seed, "quantity") * 10) + 1).cast("int").alias("quantity"),
        uniform(seed, "margin").alias("u_margin"),
        normal(seed, "sales_noise").alias("z_sales"),
        normal(seed, "profit_noise").alias("z_profit"),
    )
    joined = drawn.join(F.broadcast(products), "product_idx")
    uplift = F.when(F.month("order_date").isin(SEASON_MONTHS), F.lit(SEASON_UPLIFT)).otherwise(F.lit(1.0))
    price = F.col("base_price") * F.col("quantity") * factor[F.col("region")] * uplift
    sales = F.round(F.greatest(price + SALES_NOISE_SD * F.col("z_sales"), F.lit(SALES_FLOOR)), 2)
    margin = F.col("margin_low") + (F.col("margin_high") - F.col("margin_low")) * F.col("u_margin")
    priced = joined.withColumn("sales", sales).withColumn(
        "profit", F.round(F.col("sales") * margin + PROFIT_NOISE_SD * F.col("z_profit"), 2)
    )

    null_profit = _pick(orders, seed, "null_profit", 3)
    null_region = _pick(orders, seed, "null_region", 2)
    null_category = _pick(orders, seed, "null_category", 1)
    repeated = _pick(orders, seed, "repeat", 3)
    planted = priced.select(
        "i",
        "order_id",
        "order_date",
        F.when(~F.col("i").isin(null_region), F.col("region")).alias("region"),
        F.when(~F.col("i").isin(null_category), F.col("category")).alias("category"),
        "sub_category",
        "product_name",
        F.col("sales").cast("double").alias("sales"),
        F.when(~F.col("i").isin(null_profit), F.col("profit")).cast("double").alias("profit"),
        "quantity",
    )
    return planted.unionByName(planted.filter(F.col("i").isin(repeated))).drop("i")
