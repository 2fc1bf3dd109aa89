"""Tables stored as several files, tables that grow within a session, and
exports whose lines or amounts are unusual."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlens.operators.cleaning import repeat_rows
from orderlens.plans import jobs
from orderlens.schema import CSV_HEADER, ORDER_FEED_SCHEMA
from orderlens.sources.csv_lines import ingest_csv_lines
from orderlens.sources.exports import load_or_generate_orders, to_stored_types
from tests.conftest import assert_same_rows

FIELDS = ["order_id", "order_date", "region", "category", "sub_category", "product_name", "sales", "profit", "quantity"]


@pytest.fixture()
def split_feed(spark, data_root, scratch_dir):
    """The smallest order feed and CSV lines, stored as folders of three files."""
    for name in ("order_feed", "feed_lines"):
        table = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        table.repartition(3).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    return scratch_dir


def test_new_files_show_in_the_same_session(spark, data_root, split_feed):
    before = jobs.run_clean_orders(spark, split_feed).count()
    rejected = jobs.run_quarantine_rejected_orders(spark, split_feed).count()
    more = spark.read.schema(ORDER_FEED_SCHEMA).parquet(os.path.join(data_root, "sf0.01", "order_feed.parquet"))
    more.write.mode("append").parquet(os.path.join(split_feed, "order_feed.parquet"))
    assert jobs.run_clean_orders(spark, split_feed).count() > before
    assert jobs.run_quarantine_rejected_orders(spark, split_feed).count() > rejected


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        (",d,r,c,s,p,1,2,3", [None, "d", "r", "c", "s", "p", "1", "2", "3"]),
        ("i,d,r,c,s,p,1,2,", ["i", "d", "r", "c", "s", "p", "1", "2", None]),
        ('i,d,r,c,s,Tape "a,b",1,2,3', ["i", "d", "r", "c", "s", "Tape a,b", "1", "2", "3"]),
        ('i,d,r,c,s,"a ""b"", c",1,2,3', ["i", "d", "r", "c", "s", 'a "b", c', "1", "2", "3"]),
        ('i,d,r,c,s,"a" tail,1,2,3', ["i", "d", "r", "c", "s", "a tail", "1", "2", "3"]),
        ('i,d,r,c,s,"' + "x," * 50_000 + '",1,2,3', ["i", "d", "r", "c", "s", "x," * 50_000, "1", "2", "3"]),
        (",i,d,r,c,s,p,1,2,3", None),
    ],
)
def test_csv_lines_split_outside_quotes(spark, line, expected):
    lines = spark.createDataFrame([("f", 1, CSV_HEADER), ("f", 2, line)], "file_name string, line_no int, line string")
    rows, quarantine = ingest_csv_lines(lines)
    found = [[r[c] for c in FIELDS] for r in rows.collect()]
    assert found == ([expected] if expected else [])
    assert quarantine.count() == (0 if expected else 1)


def test_absent_export_is_generated_and_read_again(spark, data_root, scratch_dir):
    catalog, factors = (
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{t}.parquet")) for t in ("product_catalog", "region_factors")
    )
    path = os.path.join(scratch_dir, "order_feed.parquet")
    first = load_or_generate_orders(spark, path, catalog, factors)
    assert first.count() > 300
    assert_same_rows(load_or_generate_orders(spark, path, catalog, factors), first)


def test_amount_too_large_for_the_stored_table_fails(spark):
    row = ("ORD-1", "2024-01-02", "r", "c", "s", "p", 123456789.5, 1.0, 1.0, 2024, 1)
    orders = spark.createDataFrame([row], ", ".join(f"{c} string" for c in FIELDS[:6]) + ", sales double, profit double, quantity double, order_year int, order_month int")
    with pytest.raises(Exception, match="ORD-1"):
        to_stored_types(orders).collect()


def test_copies_of_a_hot_group_come_from_several_tasks(spark):
    groups = spark.createDataFrame([("a", 3_000_000)], "name string, copies long")
    tasks = repeat_rows(groups, F.col("copies")).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(t["count"] for t in tasks) == 3_000_000
    assert len(tasks) > 1
