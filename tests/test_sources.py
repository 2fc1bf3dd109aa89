"""Sources and sinks: CSV export round trip, the export read of the
training job, the generated sample, the database table and CSV lines."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import assert_same_rows
from orderlens.operators import cleaning
from orderlens.schema import CLEAN_ORDER_SCHEMA, FEED_LINES_SCHEMA, ORDER_FIELDS
from orderlens.sources import tables
from orderlens.sources.csv_lines import ingest_csv_lines
from orderlens.sources.exports import export_orders_csv, load_or_generate_orders, load_sales_table
from orderlens.sources.generator import generate_sample_orders


def test_csv_export_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Product names made up for the test: commas, quotes, spaces, non-ASCII letters.
    rows = [
        ("O-1", dt.date(2024, 1, 2), " Eastgate", "Paper & Filing", "Labels", 'Label "Pro", 27" wide', 12.5, -1.25, 2.0, 2024, 1),
        ("O-2", dt.date(2024, 2, 3), "eastgate ", "Électronique", "Ça va", "Zoë & Co, Stool", 1.0e7, 0.1, 2.5, 2024, 2),
    ]
    clean = spark.createDataFrame(rows, CLEAN_ORDER_SCHEMA)
    path = os.path.join(scratch_dir, "export")
    back = export_orders_csv(clean, path)
    assert_same_rows(back, clean)
    again = export_orders_csv(clean, path)
    assert again.count() == 2


def test_generated_sample_shape_and_determinism(spark, sf001):
    catalog = tables.read_product_catalog(spark, sf001)
    factors = tables.read_region_factors(spark, sf001)
    a = generate_sample_orders(spark, catalog, factors, rows=320, seed=42)
    b = generate_sample_orders(spark, catalog, factors, rows=320, seed=42, partitions=7)
    assert a.columns == ORDER_FIELDS
    assert a.count() == 323
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert a.filter("profit IS NULL").select("order_id").distinct().count() == 3
    assert a.filter("region IS NULL").select("order_id").distinct().count() == 2
    assert a.filter("category IS NULL").select("order_id").distinct().count() == 1
    assert a.groupBy("order_id").count().filter("count = 2").count() == 3
    assert a.agg(F.min("sales")).first()[0] >= 12.0
    assert a.agg(F.min("order_date"), F.max("order_date")).first()[0] >= dt.date(2022, 1, 1)


def test_generated_sample_distribution(spark, sf001):
    catalog = tables.read_product_catalog(spark, sf001)
    factors = tables.read_region_factors(spark, sf001)
    rows = 100_000
    sample = generate_sample_orders(spark, catalog, factors, rows=rows, seed=7)
    shares = {r["region"]: r["count"] / rows for r in sample.groupBy("region").count().collect() if r["region"]}
    for r in factors.collect():
        assert abs(shares[r["region"]] - r["order_share"]) < 0.02 * r["order_share"] + 0.003
    q_mean = sample.agg(F.avg("quantity")).first()[0]
    assert abs(q_mean - 5.5) < 0.02 * 5.5


def test_load_or_generate_writes_once(spark, sf001, scratch_dir):
    catalog = tables.read_product_catalog(spark, sf001)
    factors = tables.read_region_factors(spark, sf001)
    path = os.path.join(scratch_dir, "orders_export")
    first = load_or_generate_orders(spark, path, catalog, factors)
    assert first.count() == 323
    assert all(t == "string" for _, t in first.dtypes)
    second = load_or_generate_orders(spark, path, catalog, factors, seed=99)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, second.collect()), key=str)
    existing = load_or_generate_orders(spark, tables.table_path(sf001, "order_feed"), catalog, factors)
    assert existing.count() == tables.read_order_feed(spark, sf001).count()


def test_load_sales_table_replaces_contents(spark, sf001, scratch_dir):
    clean = cleaning.clean_orders(tables.read_order_feed(spark, sf001))
    location = os.path.join(scratch_dir, "warehouse")
    first = load_sales_table(clean, database="retail_test", location=location).count()
    second = load_sales_table(clean, database="retail_test", location=location)
    assert second.count() == first == clean.count()
    assert dict(second.dtypes)["sales"] == "decimal(10,2)" and dict(second.dtypes)["quantity"] == "int"


def test_csv_lines_rules(spark):
    header = "Order ID,Order Date,Region,Category,Sub-Category,Product Name,Sales,Profit,Quantity"
    t = dt.datetime(2024, 1, 1)
    # Lines made up for the test: a byte-order mark, quoting, CR endings, blanks, bad counts, a bad header.
    lines = [
        ("a.csv", 1, "\ufeff" + header + "\r", t),
        ("a.csv", 2, 'ORD-1,2024-01-02,East,Paper,Labels,"Labels, ""big""",12.0,1.0,2\r', t),
        ("a.csv", 3, "", t),
        ("a.csv", 4, "ORD-2,2024-01-02,East,Paper,Labels,Tape,NA,,3", t),
        ("a.csv", 5, "ORD-3,2024-01-02,East,Paper,Labels,Tape,1.0,1.0", t),
        ("a.csv", 6, "ORD-4,2024-01-02,East,Paper,Labels,Tape,1.0,1.0,1,extra", t),
        ("b.csv", 1, "order id,date", t),
        ("b.csv", 2, "ORD-5,2024-01-02,East,Paper,Labels,Tape,1.0,1.0,1", t),
    ]
    rows, quarantine = ingest_csv_lines(spark.createDataFrame(lines, FEED_LINES_SCHEMA))
    got = {r["line_no"]: r for r in rows.filter("file_name = 'a.csv'").collect()}
    assert sorted(got) == [2, 4]
    assert got[2]["product_name"] == 'Labels, "big"' and got[2]["quantity"] == "2"
    assert got[4]["sales"] is None and got[4]["profit"] is None
    reasons = sorted((r["file_name"], r["line_no"], r["reason"]) for r in quarantine.collect())
    assert reasons == [
        ("a.csv", 5, "field_count"), ("a.csv", 6, "field_count"),
        ("b.csv", 1, "bad_header"), ("b.csv", 2, "bad_header"),
    ]
