"""Profiling of the raw order feed: preview, column profile, missing and
duplicate counts, numeric summaries and approximate quartiles.

Each profile is one aggregate over the feed (one scan); per-column results
are built as one wide row and turned into one row per column with
``unpivot``, so the work never depends on the number of columns.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import exact_sum
from orderlens.functions.parsing import is_missing, parse_number
from orderlens.operators.cleaning import order_fields_as_text
from orderlens.operators.quantiles import exact_quantiles, in_value_order
from orderlens.schema import NUMBER_FIELDS, ORDER_FIELDS


def preview_orders(feed: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` feed rows in arrival order (time, file, then fields).

    Planned as a per-partition top-n and a final merge of n rows each.
    """
    keys = ["received_at", "source_file", *ORDER_FIELDS]
    return feed.orderBy(*[F.asc_nulls_first(k) for k in keys]).limit(n).select(*feed.columns)


def _present(feed: DataFrame, name: str):
    c = F.col(name)
    return ~is_missing(c) if name in ORDER_FIELDS else c.isNotNull()


def column_profile(feed: DataFrame) -> DataFrame:
    """Per column: type name, present values and the table's row count."""
    names = feed.columns
    wide = feed.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(_present(feed, c)).alias(c) for c in names],
    )
    types = F.create_map(*[x for f in feed.schema.fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    return wide.unpivot(["__rows"], names, "column_name", "non_null").select(
        "column_name",
        types[F.col("column_name")].alias("data_type"),
        F.col("non_null").cast("bigint").alias("non_null"),
        F.col("__rows").cast("bigint").alias("row_count"),
    )


def null_counts(feed: DataFrame) -> DataFrame:
    """Missing values per column: null or, for order fields, a missing token."""
    names = feed.columns
    wide = feed.agg(*[F.count_if(~_present(feed, c)).alias(c) for c in names])
    return wide.unpivot([], names, "column_name", "missing").select(
        "column_name", F.col("missing").cast("bigint").alias("missing")
    )


def duplicate_row_count(feed: DataFrame) -> DataFrame:
    """Raw rows that repeat an earlier row in all nine order fields.

    One grouped count of the nine fields (combined map-side, so a group with
    many copies costs one row per partition), then the sum of copies - 1.
    """
    groups = order_fields_as_text(feed).groupBy(*ORDER_FIELDS).agg(F.count(F.lit(1)).alias("k"))
    return groups.agg(F.coalesce(F.sum(F.col("k") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def _numbers(feed: DataFrame) -> DataFrame:
    return feed.select(*[parse_number(c).alias(c) for c in NUMBER_FIELDS])


def describe_numeric_columns(feed: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, quartiles (linear interpolation) and max
    of parsed sales, profit and quantity over all raw rows.

    The feed is read once, to count rows per distinct value; all figures come
    from those counts. Sums are exact decimals, so the mean does not depend on
    how rows are partitioned. Quartiles are exact: they are looked up by rank.
    """
    nums = _numbers(feed)
    long = nums.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in NUMBER_FIELDS])).alias("p")
    ).select("p.*")
    counts = (
        long.filter(F.col("v").isNotNull())
        .groupBy("column_name", F.col("v").alias("number"))
        .agg(F.count(F.lit(1)).alias("n"), exact_sum("v").alias("total"))
    )
    ordered = in_value_order(counts).persist(StorageLevel.DISK_ONLY)
    try:
        quartiles = exact_quantiles(ordered, [0.25, 0.5, 0.75])
        # One row per column reaches the driver, here and below.
        sums = ordered.groupBy("column_name").agg(
            F.sum("n").alias("count"), exact_sum("total").alias("total"), F.min("number").alias("min"), F.max("number").alias("max")
        )
        known = {row["column_name"]: row for row in sums.collect()}
        means = {name: row["total"] / row["count"] for name, row in known.items()}
        spreads = {}
        if means:
            mean = F.create_map(*[F.lit(x) for pair in means.items() for x in pair])[F.col("column_name")]
            squares = ordered.groupBy("column_name").agg(F.sum(F.col("n") * F.pow(F.col("number") - mean, 2.0)).alias("squares"))
            spreads = {row["column_name"]: row["squares"] for row in squares.collect()}
    finally:
        ordered.unpersist()

    def described(name: str) -> tuple:
        if name not in known:
            return (name, 0, *[None] * 7)
        count, low, high = (known[name][x] for x in ("count", "min", "max"))
        deviation = math.sqrt(spreads[name] / (count - 1)) if count > 1 else None
        return (name, count, means[name], deviation, low, *quartiles[name], high)

    return feed.sparkSession.createDataFrame(
        [described(c) for c in NUMBER_FIELDS],
        "column_name string, count bigint, mean double, std double, min double, p25 double, p50 double, p75 double, max double",
    )


def approx_numeric_quartiles(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of sales, profit and quantity in bounded memory.

    ``percentile_approx`` keeps a fixed-size sketch per partition; returned
    values occur in the column and their rank is within n / accuracy of the
    exact rank. The count is exact.
    """
    nums = _numbers(feed)
    qs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    aggs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(c).alias("n"),
            F.percentile_approx(c, qs, accuracy).alias("q"),
        ).alias(c)
        for c in NUMBER_FIELDS
    ]
    wide = nums.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.col(c) for c in NUMBER_FIELDS])).alias("s")).select(
        "s.column_name",
        F.col("s.n").cast("bigint").alias("n"),
        F.col("s.q")[0].alias("p25"),
        F.col("s.q")[1].alias("p50"),
        F.col("s.q")[2].alias("p75"),
    )


def late_order_arrivals(feed: DataFrame) -> DataFrame:
    """How late feed rows arrive: rows with a valid order date, bucketed by
    days from the order date to the (UTC) arrival date, with their count,
    exact sales total (unparseable sales ignored) and the largest delay.

    Buckets: 'before_order' (negative), 'under_20_days', '20_to_400_days'
    and 'over_400_days'. One grouped aggregate with a handful of keys.
    """
    from orderlens.functions.parsing import parse_date

    arrival = F.to_date(F.to_utc_timestamp(F.col("received_at"), F.current_timezone()))
    delay = F.datediff(arrival, parse_date("order_date"))
    bucket = (
        F.when(delay < 0, "before_order")
        .when(delay < 20, "under_20_days")
        .when(delay <= 400, "20_to_400_days")
        .otherwise("over_400_days")
    )
    rows = feed.select(delay.alias("delay"), bucket.alias("arrival_delay"), parse_number("sales").alias("sales"))
    return (
        rows.filter(F.col("delay").isNotNull())
        .groupBy("arrival_delay")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.coalesce(exact_sum("sales"), F.lit(0)).cast("double").alias("sales"),
            F.max("delay").cast("int").alias("max_delay_days"),
        )
    )
