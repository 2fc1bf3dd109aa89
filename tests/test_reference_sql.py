"""Every job that reference SQL can state is compared row by row with it,
on the sf0.01 tables and on the small odd tables (nulls, repeats, repeated
keys)."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, duck
from orderlens.sources import csv_lines_sql


def test_csv_quarantine_matches_reference_sql(spark, data_root, scratch_dir):
    from orderlens.sources.csv_lines import ingest_csv_lines
    from orderlens.sources.tables import read_feed_lines

    for folder in ["sf0.01", "odd"]:
        tables_dir = os.path.join(data_root, folder)
        _, quarantine = ingest_csv_lines(read_feed_lines(spark, tables_dir))
        assert_same_rows(quarantine, duck(csv_lines_sql.CSV_QUARANTINE_SQL, tables_dir))
