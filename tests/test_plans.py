"""Physical plans: scans read only the columns a job needs, no Python UDF
sits in the row path of the cleaning and report jobs, and the bootstrap
interval honours its error bound."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from orderlens.operators import cleaning, reports
from orderlens.operators.bootstrap import bootstrap_group_totals
from orderlens.sources.tables import read_order_feed, read_stored_orders


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.top_categories(read_stored_orders(spark, sf001)))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    text = " ".join(read_schema)
    assert "category" in text and "sales" in text
    assert "product_name" not in text and "order_id" not in text


def test_cleaning_runs_without_python(spark, sf001):
    feed = read_order_feed(spark, sf001)
    for df in [cleaning.drop_incomplete_orders(feed), reports.sales_dashboard(feed)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_bootstrap_interval_within_bound(spark, sf001):
    clean = cleaning.clean_orders(read_order_feed(spark, sf001))
    stats = {
        r["region"]: (r["n"], r["s"])
        for r in clean.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("sales").alias("s")).collect()
    }
    rows = bootstrap_group_totals(clean, key="region").collect()
    assert {r["group_key"] for r in rows} == set(stats)
    for r in rows:
        n, s = stats[r["group_key"]]
        assert r["low"] <= r["total"] <= r["high"]
        if n == 1:
            assert r["low"] == r["high"] == r["total"]
            continue
        w = 1.96 * s * math.sqrt(n)
        assert abs(r["low"] - (r["total"] - w)) <= 0.25 * w
        assert abs(r["high"] - (r["total"] + w)) <= 0.25 * w


def test_bootstrap_ignores_partitioning_of_totals(spark, data_root):
    clean = cleaning.clean_orders(read_order_feed(spark, os.path.join(data_root, "sf0.001")))
    a = {r["group_key"]: r["total"] for r in bootstrap_group_totals(clean, key="category").collect()}
    b = {r["group_key"]: r["total"] for r in bootstrap_group_totals(clean.repartition(5), key="category").collect()}
    assert a == b


def test_cleaning_ignores_partitioning(spark, sf001):
    from conftest import assert_same_rows

    feed = read_order_feed(spark, sf001)
    assert_same_rows(cleaning.clean_orders(feed.repartition(7)), cleaning.clean_orders(feed))
    assert_same_rows(reports.sales_dashboard(feed.repartition(3)), reports.sales_dashboard(feed))


def test_bootstrap_with_many_groups(spark, sf001):
    clean = cleaning.clean_orders(read_order_feed(spark, sf001))
    expected = {
        r["product_name"]: r["s"]
        for r in clean.groupBy("product_name").agg(F.sum(F.col("sales").cast("decimal(38,10)")).alias("s")).collect()
    }
    rows = bootstrap_group_totals(clean, key="product_name", draws=50).collect()
    assert len(rows) == len(expected) > 256
    for r in rows:
        assert abs(r["total"] - float(expected[r["group_key"]])) < 1e-6
        assert r["low"] <= r["total"] <= r["high"]


def test_bootstrap_is_reproducible(spark, sf001):
    clean = cleaning.clean_orders(read_order_feed(spark, sf001))
    a = sorted(tuple(r) for r in bootstrap_group_totals(clean, key="region", draws=200).collect())
    b = sorted(tuple(r) for r in bootstrap_group_totals(clean, key="region", draws=200).collect())
    assert a == b


def test_approx_quartiles_rank_error(spark, sf001):
    import numpy as np

    from orderlens.operators import profiling

    feed = read_order_feed(spark, sf001)
    values = profiling._numbers(feed).toPandas()
    for r in profiling.approx_numeric_quartiles(feed).collect():
        v = np.sort(values[r["column_name"]].dropna().to_numpy())
        n = len(v)
        assert r["n"] == n
        for q, key in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            x = r[key]
            lo, hi = np.searchsorted(v, x, "left"), np.searchsorted(v, x, "right") - 1
            assert lo <= hi, f"{x} does not occur in {r['column_name']}"
            target = q * (n - 1)
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n
