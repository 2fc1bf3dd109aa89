"""CSV exports with bad lines, and streams whose rows come in any order and grouping."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from orderlens.operators.reports import correlation_matrix
from orderlens.schema import CSV_HEADER
from orderlens.sources.csv_lines import read_csv_lines
from orderlens.sources.exports import read_order_export

GOOD = 'ORD-{n},2024-01-02,Eastgate,Electronics,Cables,"Cable, 2 m",{n}.5,1.0,2'


def write_lines(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write("".join(line + "\n" for line in lines))


def test_bad_lines_of_an_export_are_quarantined_with_a_reason(spark, scratch_dir):
    # Lines made up for the test: eight fields, ten fields, and a file with another header.
    export, quarantine = os.path.join(scratch_dir, "export"), os.path.join(scratch_dir, "quarantine")
    short, long = "ORD-8,2024-01-02,Eastgate,Electronics,Cables,Cable,8.5,1.0", GOOD.format(n=10) + ",x"
    write_lines(export, "a.csv", ["﻿" + CSV_HEADER, GOOD.format(n=1), short, "", long, GOOD.format(n=2)])
    write_lines(export, "b.csv", ["Region,Order ID", "Eastgate,ORD-3"])
    rows = read_order_export(spark, export, quarantine).collect()
    assert sorted((r["order_id"], r["product_name"], r["sales"]) for r in rows) == [("ORD-1", "Cable, 2 m", "1.5"), ("ORD-2", "Cable, 2 m", "2.5")]
    bad = spark.read.parquet(quarantine).select(F.regexp_extract("file_name", r"\w+\.csv$", 0), "line_no", "line", "reason")
    assert sorted(map(tuple, bad.collect())) == [
        ("a.csv", 3, short, "field_count"),
        ("a.csv", 5, long, "field_count"),
        ("b.csv", 1, "Region,Order ID", "bad_header"),
        ("b.csv", 2, "Eastgate,ORD-3", "bad_header"),
    ]


def test_lines_of_a_large_file_are_numbered_over_many_tasks(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "large")
    write_lines(folder, "a.csv", [f"line {k}" for k in range(1, 50_001)])
    write_lines(folder, "b.csv", ["line 1", "line 2"])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        lines = read_csv_lines(spark, folder)
        assert spark.read.text(folder).rdd.getNumPartitions() > 5
        assert lines.count() == 50_002
        assert lines.where(F.concat(F.lit("line "), "line_no") != F.col("line")).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def order(order_id: str, sales: str, day: int) -> tuple:
    received = dt.datetime(2024, 3, day, tzinfo=dt.timezone.utc)
    return (order_id, "2024-01-02", "Eastgate", "Electronics", "Cables", "Cable", sales, "1.0", "2", "f.csv", received)


# The copy of ORD-1 at 10 that was received on day 1 comes last; so 20 is the current version.
ARRIVALS = [
    [order("ORD-1", "20", 3), order("ORD-1", "10", 5), order("ORD-2", "7", 2)],
    [order("ORD-2", "7.0", 4), order("ORD-2", "8", 3)],
    [order("ORD-1", "10", 1), order("ORD-2", "oops", 9)],
]


def test_correlations_with_missing_and_constant_values(spark):
    rows = [(1.0, 2.0, 5.0, None), (2.0, 4.0, 5.0, None), (3.0, None, 5.0, 1.0), (4.0, 1.0, 5.0, None)]
    frame = spark.createDataFrame(rows, "a double, b double, c double, d double")
    found = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation_matrix(frame, list("abcd")).collect()}
    assert len(found) == 16
    assert found["a", "a"] == found["b", "b"] == 1.0
    assert found["a", "b"] == found["b", "a"] == pytest.approx(np.corrcoef([1, 2, 4], [2, 4, 1])[0, 1])
    assert all(value is None for pair, value in found.items() if "c" in pair or "d" in pair)
