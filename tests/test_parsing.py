"""Strict parsing of text fields: numbers, dates, tokens and form entries."""

from __future__ import annotations

import pytest

from orderlens.functions.parsing import (
    null_if_missing,
    parse_date,
    parse_number,
    parse_request_number,
    request_number_is_valid,
)

NUMBERS = {
    "12": 12.0, "-3.5": -3.5, ".5": 0.5, "1e3": 1000.0, " 12.0 ": 12.0, "12.": 12.0, "+7": 7.0,
    "0": 0.0, "-0.25": -0.25, "1E-2": 0.01,
    "oops": None, "1,234.50": None, "$45.00": None, "inf": None, "NaN": None, "1/2": None,
    "": None, "NA": None, "1d": None, "1e999": None, "\t5": None, "- 5": None, None: None,
}


@pytest.mark.parametrize("text,expected", list(NUMBERS.items()))
def test_parse_number(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_number("s").alias("v")).first()["v"] == expected


DATES = {
    "2024-02-29": "2024-02-29", "2023-01-31": "2023-01-31",
    "2024-5-7": None, "2023-02-30": None, "2024/01/05": None, " 2024-01-05": None,
    "2024-01-05 ": None, "20240105": None, "TBD": None, "0000-01-01": None, "": None, None: None,
}


@pytest.mark.parametrize("text,expected", list(DATES.items()))
def test_parse_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    value = df.select(parse_date("s").alias("d")).first()["d"]
    assert (value.isoformat() if value else None) == expected


@pytest.mark.parametrize(
    "text,missing",
    [("", True), ("NA", True), ("N/A", True), ("n/a", True), ("NULL", True), ("null", True),
     ("NaN", True), ("nan", True), ("None", True), ("<NA>", True), ("#N/A", True),
     (" NA", False), ("na", False), ("East", False), ("oops", False)],
)
def test_missing_tokens_match_exactly(spark, text, missing):
    df = spark.createDataFrame([(text,)], "s string")
    assert (df.select(null_if_missing("s").alias("v")).first()["v"] is None) == missing


REQUESTS = {
    "3": (True, 3.0), " 4.5 ": (True, 4.5), "1e3": (True, 1000.0), "-250": (True, -250.0),
    "nan": (True, None), "NaN": (True, None), " NAN\t": (True, None),
    "inf": (False, None), "Infinity": (False, None), "1,5": (False, None), "$12": (False, None),
    "abc": (False, None), "": (False, None), None: (False, None), "1e999": (False, None),
}


@pytest.mark.parametrize("text,expected", list(REQUESTS.items()))
def test_request_numbers(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    row = df.select(request_number_is_valid("s").alias("ok"), parse_request_number("s").alias("v")).first()
    assert (row["ok"], row["v"]) == expected


def test_money_label(spark):
    from orderlens.functions.money import money_label

    df = spark.createDataFrame([(1234.5,), (-3.0,), (0.0,)], "x double")
    assert [r["l"] for r in df.select(money_label("x").alias("l")).collect()] == ["$1,234.50", "-$3.00", "$0.00"]


def test_custom_missing_tokens(spark):
    df = spark.createDataFrame([("-",), ("NA",)], "s string")
    got = [r["v"] for r in df.select(null_if_missing("s", tokens=["-"]).alias("v")).collect()]
    assert got == [None, "NA"]
