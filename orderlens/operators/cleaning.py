"""Cleaning of the raw order feed.

The feed arrives as text. Cleaning runs in a fixed order, because each step
changes what the next one sees:

1. missing-value tokens become null and rows equal in all nine order fields
   collapse to one (nothing is parsed, trimmed or case-folded first);
2. dates and numbers are parsed strictly, and rows without a valid date or
   sales value are dropped;
3. missing text fields take the column's most frequent value and missing
   profit and quantity the column's median, both taken over the rows of step 2;
4. only orders with positive sales and quantity are kept;
5. order year and month are added.

Statistics are small results: they are computed once, brought to the
driver as a handful of scalars and applied as literals, so the row-level work
is a narrow map after the de-duplication shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.parsing import is_missing, null_if_missing, parse_date, parse_number
from orderlens.operators.quantiles import exact_quantiles, in_value_order
from orderlens.schema import NUMBER_FIELDS, ORDER_FIELDS, TEXT_FIELDS
from orderlens.session import partitions_by_size, work_table


class MalformedDateError(ValueError):
    """Raised by the strict date check when a present order date does not parse."""


# ---------------------------------------------------------------------------
# Row-level steps
# ---------------------------------------------------------------------------


def order_fields_as_text(feed: DataFrame) -> DataFrame:
    """The nine order fields with missing-value tokens turned into null."""
    return feed.select(*[null_if_missing(F.col(c)).alias(c) for c in ORDER_FIELDS])


def drop_duplicate_orders(feed: DataFrame) -> DataFrame:
    """One row per group of feed rows equal in all nine order fields.

    Source file and arrival time are ignored; null equals null. The
    aggregation combines copies on the map side before the shuffle, so a group
    holding a large share of all rows costs one row per input partition.
    """
    return order_fields_as_text(feed).dropDuplicates(ORDER_FIELDS)


def parse_order_dates(feed: DataFrame) -> DataFrame:
    """Every feed row with its date text and the strictly parsed date."""
    return feed.select(
        "order_id",
        F.col("order_date").alias("order_date_text"),
        parse_date("order_date").alias("order_date"),
    )


def coerce_order_numbers(feed: DataFrame) -> DataFrame:
    """Every feed row with sales, profit and quantity parsed as numbers."""
    return feed.select("order_id", *[parse_number(c).alias(c) for c in NUMBER_FIELDS])


def parse_orders(rows: DataFrame) -> DataFrame:
    """Type text order rows: date, the four text fields, three numbers."""
    return rows.select(
        "order_id",
        parse_date("order_date").alias("order_date"),
        *TEXT_FIELDS,
        *[parse_number(c).alias(c) for c in NUMBER_FIELDS],
    )


def drop_incomplete_orders(feed: DataFrame) -> DataFrame:
    """Distinct feed rows, parsed, that have a valid order date and sales."""
    parsed = parse_orders(drop_duplicate_orders(feed))
    return parsed.filter(F.col("order_date").isNotNull() & F.col("sales").isNotNull())


def complete_orders(feed: DataFrame) -> DataFrame:
    """The rows of ``drop_incomplete_orders``, written once as a work table."""
    with partitions_by_size(feed):
        return work_table(drop_incomplete_orders(feed), "complete-orders")


def add_date_parts(rows: DataFrame) -> DataFrame:
    """Add order year and month (1 to 12) of the order date."""
    return rows.withColumns(
        {
            "order_year": F.year("order_date").cast("int"),
            "order_month": F.month("order_date").cast("int"),
        }
    )


# ---------------------------------------------------------------------------
# Fill statistics
# ---------------------------------------------------------------------------


def _most_frequent(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, fill_value, occurrences) for each column: the non-null
    value in the most rows, a tie going to the smallest in code-point order.

    Counting is a grouped aggregate on (column, value) with map-side combine,
    and the pick per column is one more aggregate with ``min_by`` over
    (-count, value), so no value list is gathered in one place.
    """
    long = rows.unpivot([], columns, "column_name", "value").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    picked = counts.groupBy("column_name").agg(
        F.min_by("value", F.struct((-F.col("n")).alias("k"), F.col("value"))).alias("fill_value"),
        F.max("n").alias("occurrences"),
    )
    names = rows.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(picked, "column_name", "left").select(
        "column_name",
        "fill_value",
        F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
    )


def _medians(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, median) for each column: the exact median of its non-null
    values, the mean of the two middle values for an even count."""
    found = learn_fill_values(rows, [], columns).numbers
    return rows.sparkSession.createDataFrame([(c, found[c]) for c in columns], "column_name string, median double")


def fill_text_modes(rows: DataFrame) -> DataFrame:
    """Most frequent value of region, category, sub-category and product name."""
    return _most_frequent(rows, TEXT_FIELDS)


def fill_numeric_medians(rows: DataFrame) -> DataFrame:
    """Exact median of profit and quantity."""
    return _medians(rows, ["profit", "quantity"])


@dataclass(frozen=True)
class FillValues:
    """The values that replace missing fields, learned from a set of rows."""

    text: dict[str, str | None]
    numbers: dict[str, float | None]

    def apply(self, rows: DataFrame) -> DataFrame:
        fills: dict[str, Column] = {}
        for c, v in self.text.items():
            fills[c] = F.coalesce(F.col(c), F.lit(v).cast("string"))
        for c, v in self.numbers.items():
            fills[c] = F.coalesce(F.col(c), F.lit(v).cast("double"))
        return rows.withColumns(fills)


def learn_fill_values(
    rows: DataFrame, text_columns: list[str], number_columns: list[str]
) -> FillValues:
    """Modes of the text columns and medians of the number columns.

    Rows are counted per distinct value of each column (combined map-side, so hot
    values cost one row per partition). One aggregate over the counts picks each
    text column's most frequent value (ties to the smallest). Only the counts of
    numbers are put in value order, in which the medians are looked up by rank.
    """

    def counts(columns: list[str], name: str, kind: str) -> DataFrame:
        values = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast(kind).alias(name)) for c in columns]
        each = rows.select(F.explode(F.array(*values)).alias("p")).select("p.*").filter(F.col(name).isNotNull())
        return each.groupBy("column_name", name).agg(F.count(F.lit(1)).alias("n"))

    text: dict[str, str | None] = dict.fromkeys(text_columns)
    if text_columns:
        most_frequent = F.min_by("text", F.struct((-F.col("n")).alias("k"), F.col("text"))).alias("mode")
        modes = counts(text_columns, "text", "string").groupBy("column_name").agg(most_frequent)
        text |= {r["column_name"]: r["mode"] for r in modes.collect()}
    medians: dict[str, list[float]] = {}
    if number_columns:
        ordered = in_value_order(counts(number_columns, "number", "double")).persist(StorageLevel.DISK_ONLY)
        try:
            medians = exact_quantiles(ordered, [0.5])
        finally:
            ordered.unpersist()
    return FillValues(text=text, numbers={c: medians.get(c, [None])[0] for c in number_columns})


# ---------------------------------------------------------------------------
# Whole cleaning jobs
# ---------------------------------------------------------------------------


def clean_orders(feed: DataFrame) -> DataFrame:
    """Typed, de-duplicated, filled order rows with positive sales and quantity.

    The feed is read and de-duplicated once; fill values and result come from a
    work table of the complete rows. Nothing is cached: Spark would answer later
    reads of the same folder from the cache even after new files arrived there.
    """
    complete = complete_orders(feed)
    fills = learn_fill_values(complete, TEXT_FIELDS, ["profit", "quantity"])
    clean = fills.apply(complete).filter((F.col("sales") > 0) & (F.col("quantity") > 0))
    return add_date_parts(clean)


def check_order_dates_strict(feed: DataFrame) -> DataFrame:
    """Every feed row whose present order date does not parse (repeats kept)."""
    date = F.col("order_date")
    return feed.filter(~is_missing(date) & parse_date(date).isNull()).select(
        "order_id", date.alias("order_date_text")
    )


def require_valid_order_dates(feed: DataFrame) -> None:
    """Fail with an error naming a malformed order date, if the feed has any."""
    bad = check_order_dates_strict(feed).limit(1).collect()
    if bad:
        raise MalformedDateError(
            f"malformed order date {bad[0]['order_date_text']!r} in order {bad[0]['order_id']!r}"
        )


def clean_orders_for_eda(feed: DataFrame) -> DataFrame:
    """The lighter cleaning of exploratory work: strict dates, no rows dropped.

    Fails when any present order date is malformed. Otherwise rows of
    ``drop_duplicate_orders`` are parsed, given year and month, and missing
    text fields and profit are filled from these same rows; sales and
    quantity are never filled.
    """
    require_valid_order_dates(feed)
    with partitions_by_size(feed):
        rows = work_table(add_date_parts(parse_orders(drop_duplicate_orders(feed))), "distinct-orders")
    fills = learn_fill_values(rows, TEXT_FIELDS, ["profit"])
    return fills.apply(rows)


def cleaning_audit(feed: DataFrame) -> DataFrame:
    """Rows left after each cleaning stage: raw, distinct, complete, clean.

    One grouped count of the nine fields (a work table) gives the raw and distinct
    counts; the quantity median over the complete rows decides which rows
    survive the positive filter; a single aggregate over the groups then
    counts every stage.
    """
    groups = order_fields_as_text(feed).groupBy(*ORDER_FIELDS).agg(
        F.count(F.lit(1)).alias("copies")
    )
    with partitions_by_size(feed):
        groups = work_table(groups, "order-groups")
    date, sales = parse_date("order_date"), parse_number("sales")
    complete_flag = date.isNotNull() & sales.isNotNull()
    complete = parse_orders(groups.filter(complete_flag).select(*ORDER_FIELDS))
    q_fill = learn_fill_values(complete, [], ["quantity"]).numbers.get("quantity")
    quantity = F.coalesce(parse_number("quantity"), F.lit(q_fill).cast("double"))
    clean_flag = complete_flag & (sales > 0) & F.coalesce(quantity > 0, F.lit(False))
    counts = groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("raw"),
        F.count(F.lit(1)).cast("bigint").alias("distinct"),
        F.count_if(complete_flag).cast("bigint").alias("complete"),
        F.count_if(clean_flag).cast("bigint").alias("clean"),
    ).first()
    stages = ["raw", "distinct", "complete", "clean"]
    return feed.sparkSession.createDataFrame([(s, counts[s]) for s in stages], "stage string, rows bigint")


def repeat_rows(groups: DataFrame, times: Column, chunk: int = 65536) -> DataFrame:
    """Emit each row ``times`` times without building one huge array: first
    one row per chunk of at most ``chunk`` copies, then the copies. The chunks
    are dealt out over tasks in between, so no task emits a whole hot group.
    Rows with a count of zero or less produce nothing."""
    # With a number given, adaptive execution leaves the small partitions apart.
    tasks = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_chunks = F.ceil(times / F.lit(chunk)).cast("int")
    chunked = groups.filter(times > 0).withColumn("_times", times.cast("long")).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1))
    ).repartition(tasks, "_chunk", *groups.columns)
    in_chunk = F.least(F.lit(chunk).cast("long"), F.col("_times") - F.col("_chunk").cast("long") * chunk)
    return chunked.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), in_chunk))).drop(
        "_times", "_chunk", "_copy"
    )


def quarantine_rejected_orders(feed: DataFrame) -> DataFrame:
    """Every raw feed row that cleaning rejects, with the first rule it fails:
    'duplicate', 'missing_date', 'missing_sales' or 'not_positive'.

    Rows are kept as text. Copies beyond the first of a group are emitted from
    the group's count, in bounded chunks, so a hot group never becomes one row
    holding all its copies.
    """
    text = order_fields_as_text(feed)
    groups = text.groupBy(*ORDER_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    duplicates = repeat_rows(groups.filter(F.col("copies") > 1), F.col("copies") - 1).select(
        *ORDER_FIELDS, F.lit("duplicate").alias("reason")
    )
    parsed_date = parse_date("order_date")
    sales = parse_number("sales")
    complete = parse_orders(groups.filter(parsed_date.isNotNull() & sales.isNotNull()).select(*ORDER_FIELDS))
    q_fill = learn_fill_values(complete, [], ["quantity"]).numbers.get("quantity")
    quantity = F.coalesce(parse_number("quantity"), F.lit(q_fill).cast("double"))
    reason = (
        F.when(parsed_date.isNull(), "missing_date")
        .when(sales.isNull(), "missing_sales")
        .when(~F.coalesce((sales > 0) & (quantity > 0), F.lit(False)), "not_positive")
    )
    firsts = groups.select(*ORDER_FIELDS, reason.alias("reason")).filter(F.col("reason").isNotNull())
    return duplicates.unionByName(firsts)
