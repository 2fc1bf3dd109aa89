"""Hand-made order rows that cover a duplicate, mode ties, fractional
medians, a bad date, a bad number, a missing token, zero sales, zero
quantity, an empty month and a top-k tie. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlens.operators import cleaning, profiling, reports
from orderlens.schema import ORDER_FEED_SCHEMA
from orderlens.sources.exports import to_stored_types

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)

EDGE_ROWS = [
    ("T-01", "2024-01-05", "East", "Furniture", "Chairs", "Stool", "100.00", "10.00", "1"),
    ("T-01", "2024-01-05", "East", "Furniture", "Chairs", "Stool", "100.00", "10.00", "1"),
    ("T-02", "2024-01-20", "West", "Technology", "Phones", "Handset", "300.00", "60.00", "2"),
    ("T-03", "2024-03-02", "", "Technology", "Phones", "Handset", "200.00", "", "4"),
    ("T-04", "2024-03-15", "West", "", "Chairs", "Stool", "50.00", "-5.00", ""),
    ("T-05", "not-a-date", "West", "Furniture", "Chairs", "Stool", "80.00", "8.00", "1"),
    ("T-06", "2024-04-01", "South", "Furniture", "Tables", "Bench", "oops", "7.00", "1"),
    ("T-07", "2024-04-09", "East", "Furniture", "Tables", "Bench", "0.00", "1.00", "3"),
    ("T-08", "2024-04-10", "NA", "Technology", "Phones", "Handset", "40.00", "30.00", "0"),
    ("T-09", "2024-04-30", "South", "Furniture", "Tables", "Bench", "150.00", "20.00", "5"),
]


@pytest.fixture(scope="module")
def edge_feed(spark):
    rows = [r + ("edge.csv", T0 + dt.timedelta(minutes=i)) for i, r in enumerate(EDGE_ROWS)]
    return spark.createDataFrame(rows, ORDER_FEED_SCHEMA)


@pytest.fixture(scope="module")
def edge_clean(edge_feed):
    return cleaning.clean_orders(edge_feed)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_missing_counts(edge_feed):
    missing = as_dict(profiling.null_counts(edge_feed), "column_name", "missing")
    assert missing == {
        "order_id": 0, "order_date": 0, "region": 2, "category": 1, "sub_category": 0,
        "product_name": 0, "sales": 0, "profit": 1, "quantity": 1, "source_file": 0, "received_at": 0,
    }


def test_duplicate_count(edge_feed):
    assert profiling.duplicate_row_count(edge_feed).first()["duplicate_rows"] == 1


def test_numeric_summary_of_few_numbers(spark):
    fields = ("T-01", "2024-01-05", "East", "Furniture", "Chairs", "Stool")
    rows = [fields + numbers + ("edge.csv", T0) for numbers in [("4.0", "7", "oops"), ("1.0", "NA", ""), ("4.0", None, "inf")]]
    feed = spark.createDataFrame(rows, ORDER_FEED_SCHEMA)
    found = {r["column_name"]: tuple(r)[1:] for r in profiling.describe_numeric_columns(feed).collect()}
    assert found["sales"] == pytest.approx((3, 3.0, 3**0.5, 1.0, 2.5, 4.0, 4.0, 4.0))
    assert found["profit"] == (1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0)
    assert found["quantity"] == (0, *[None] * 7)
    assert all(r["count"] == 0 for r in profiling.describe_numeric_columns(feed.limit(0)).collect())


def test_dashboard(edge_feed):
    row = reports.sales_dashboard(edge_feed).first().asDict()
    assert row == {
        "total_sales": 820.0, "total_profit": 134.0, "average_order_value": 102.5,
        "best_category": "Furniture", "best_region": "West",
    }


def test_dashboard_on_empty_feed(spark):
    empty = spark.createDataFrame([], ORDER_FEED_SCHEMA)
    row = reports.sales_dashboard(empty).first().asDict()
    assert row == {
        "total_sales": 0.0, "total_profit": 0.0, "average_order_value": 0.0,
        "best_category": "N/A", "best_region": "N/A",
    }


def test_fill_values_break_ties_to_smallest(edge_feed):
    complete = cleaning.drop_incomplete_orders(edge_feed)
    modes = as_dict(cleaning.fill_text_modes(complete), "column_name", "fill_value")
    medians = as_dict(cleaning.fill_numeric_medians(complete), "column_name", "median")
    assert modes["region"] == "East" and modes["category"] == "Furniture"
    assert medians == {"profit": 15.0, "quantity": 2.5}


def test_clean_rows(edge_clean):
    rows = {r["order_id"]: r for r in edge_clean.collect()}
    assert sorted(rows) == ["T-01", "T-02", "T-03", "T-04", "T-09"]
    assert rows["T-03"]["region"] == "East" and rows["T-03"]["profit"] == 15.0
    assert rows["T-04"]["category"] == "Furniture" and rows["T-04"]["quantity"] == 2.5
    assert rows["T-09"]["order_year"] == 2024 and rows["T-09"]["order_month"] == 4


def test_strict_cleaning_fails_on_bad_date(edge_feed):
    with pytest.raises(cleaning.MalformedDateError, match="not-a-date"):
        cleaning.clean_orders_for_eda(edge_feed)
    bad = cleaning.check_order_dates_strict(edge_feed).collect()
    assert [(r["order_id"], r["order_date_text"]) for r in bad] == [("T-05", "not-a-date")]


def test_quarantine_accounts_for_every_row(edge_feed, edge_clean):
    rejected = cleaning.quarantine_rejected_orders(edge_feed)
    reasons = sorted((r["order_id"], r["reason"]) for r in rejected.collect())
    assert reasons == [
        ("T-01", "duplicate"), ("T-05", "missing_date"), ("T-06", "missing_sales"),
        ("T-07", "not_positive"), ("T-08", "not_positive"),
    ]
    assert rejected.count() + edge_clean.count() == edge_feed.count()


def test_cleaning_audit_counts(edge_feed):
    audit = as_dict(cleaning.cleaning_audit(edge_feed), "stage", "rows")
    assert audit == {"raw": 10, "distinct": 9, "complete": 7, "clean": 5}


def test_sql_reports_on_stored_rows(edge_clean):
    stored = to_stored_types(edge_clean)
    assert [tuple(r) for r in reports.top_categories(stored).collect()] == [("Technology", 500.0), ("Furniture", 300.0)]
    assert [tuple(r) for r in reports.monthly_revenue(stored).collect()] == [
        ("2024-01", 400.0), ("2024-03", 250.0), ("2024-04", 150.0)
    ]
    assert [tuple(r) for r in reports.region_sales(stored).collect()] == [
        ("West", 350.0), ("East", 300.0), ("South", 150.0)
    ]
    assert [tuple(r) for r in reports.average_profit_by_category(stored).collect()] == [
        ("Technology", 37.5), ("Furniture", 8.33)
    ]
    assert [tuple(r) for r in reports.top_products(stored).collect()] == [
        ("Handset", "Technology", 500.0), ("Bench", "Furniture", 150.0), ("Stool", "Furniture", 150.0)
    ]


def test_stored_quantity_rounds_half_up(edge_clean):
    stored = {r["order_id"]: r for r in to_stored_types(edge_clean).collect()}
    assert stored["T-04"]["quantity"] == 3


def test_monthly_trend_fills_empty_month(edge_clean):
    trend = [(r["month_start"], r["sales"]) for r in reports.monthly_sales_trend(edge_clean).collect()]
    assert trend == [
        (dt.date(2024, 1, 1), 400.0), (dt.date(2024, 2, 1), 0.0),
        (dt.date(2024, 3, 1), 250.0), (dt.date(2024, 4, 1), 150.0),
    ]


def test_correlation_with_constant_year_is_null(edge_clean):
    rows = reports.correlation_matrix(edge_clean).collect()
    assert len(rows) == 25
    for r in rows:
        if "order_year" in (r["col_a"], r["col_b"]):
            assert r["corr"] is None
        elif r["col_a"] == r["col_b"]:
            assert r["corr"] == 1.0
    pairs = {(r["col_a"], r["col_b"]): r["corr"] for r in rows}
    assert pairs[("sales", "profit")] == pairs[("profit", "sales")]


def test_monthly_trend_of_empty_input_is_empty(spark, edge_clean):
    assert reports.monthly_sales_trend(edge_clean.limit(0)).count() == 0


def test_best_group(spark, edge_clean):
    row = reports.best_group(edge_clean, "region").first()
    assert (row["region"], row["total"]) == ("West", 350.0)
    tie = spark.createDataFrame([("b", 5.0), ("a", 5.0), (None, 9.0)], "k string, sales double")
    assert reports.best_group(tie, "k").first()["k"] == "a"
    assert reports.best_group(tie.filter("k is null"), "k").first()["k"] is None
