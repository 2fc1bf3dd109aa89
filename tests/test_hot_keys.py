"""A group of identical rows holding a large share of the feed: counts stay
exact, and repeated rows are emitted in bounded chunks. The rows are made
up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlens.operators import cleaning, profiling
from orderlens.operators.cleaning import repeat_rows
from orderlens.schema import ORDER_FEED_SCHEMA


def test_repeat_rows_across_chunks(spark):
    groups = spark.createDataFrame([("a", 2500), ("b", 1), ("c", 0), ("d", 1000)], "k string, n bigint")
    out = repeat_rows(groups, F.col("n"), chunk=1000)
    counts = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"a": 2500, "b": 1, "d": 1000}


def test_hot_group_of_copies(spark):
    hot = ("ORD-1", "2024-01-05", "Eastgate", "Breakroom", "Cups", "Mug", "10.0", "1.0", "2")
    t0 = dt.datetime(2024, 1, 6)
    base = spark.range(60_000).select(
        *[F.lit(v).alias(c) for v, c in zip(hot, ORDER_FEED_SCHEMA.fieldNames()[:9])],
        F.concat(F.lit("file-"), (F.col("id") % 7).cast("string")).alias("source_file"),
        (F.lit(t0) + F.make_interval(secs=F.col("id").cast("int"))).alias("received_at"),
    )
    others = spark.createDataFrame(
        [(f"ORD-{i}", "2024-02-01", "Midvale", "Electronics", "Cables", "Cable", f"{i}.5", "1.0", "1",
          "file-x", t0) for i in range(2, 30_002)],
        ORDER_FEED_SCHEMA,
    )
    feed = base.unionByName(others).repartition(8)
    assert profiling.duplicate_row_count(feed).first()["duplicate_rows"] == 59_999
    assert cleaning.drop_duplicate_orders(feed).count() == 30_001
    rejected = cleaning.quarantine_rejected_orders(feed)
    reasons = {r["reason"]: r["count"] for r in rejected.groupBy("reason").count().collect()}
    assert reasons == {"duplicate": 59_999}
    assert cleaning.clean_orders(feed).count() == 30_001


def test_shuffle_partitions_follow_the_size_of_the_files(spark, sf001, monkeypatch):
    from orderlens import session
    from orderlens.sources.tables import read_order_feed

    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    feed = read_order_feed(spark, sf001)
    monkeypatch.setattr(session, "BYTES_PER_PARTITION", 10_000)
    with session.partitions_by_size(feed):
        assert int(spark.conf.get(setting)) > 20
    assert spark.conf.get(setting, None) is None


def test_reading_tasks_take_a_bounded_share_of_many_files(spark, scratch_dir):
    from orderlens.session import partitions_by_size

    path = f"{scratch_dir}/files"
    spark.range(400).repartition(40).write.parquet(path)
    rows = spark.read.parquet(path)
    with partitions_by_size(rows):
        tasks = spark.read.parquet(path).rdd.getNumPartitions()
    assert tasks >= 20
    assert spark.read.parquet(path).rdd.getNumPartitions() < 20
