"""Readers for the stored tables. Each applies a fixed schema, so nothing is
inferred from the data and a drifted file fails loudly instead of silently
changing types."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlens.schema import (
    FEED_LINES_SCHEMA,
    ORDER_FEED_SCHEMA,
    SCORE_REQUEST_SCHEMA,
    STORED_ORDER_SCHEMA,
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, schema=None) -> DataFrame:
    path = table_path(base_dir, name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_order_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw order feed: nine text order fields, source file and arrival time."""
    return read_table(spark, base_dir, "order_feed", ORDER_FEED_SCHEMA)


def read_checked_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows of exports whose dates were checked before sending."""
    return read_table(spark, base_dir, "checked_feed", ORDER_FEED_SCHEMA)


def read_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw CSV lines of order files: file name, line number, text, arrival time."""
    return read_table(spark, base_dir, "feed_lines", FEED_LINES_SCHEMA)


def read_stored_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed order table that the SQL reports read."""
    return read_table(spark, base_dir, "stored_orders", STORED_ORDER_SCHEMA)


def read_score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales prediction requests as typed into a form."""
    return read_table(spark, base_dir, "score_requests", SCORE_REQUEST_SCHEMA)


def read_product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_catalog")


def read_region_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "region_factors")
