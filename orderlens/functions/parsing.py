"""Strict parsing of order fields that arrive as text.

All parsing is built-in column expressions, so it stays inside whole-stage
code generation; a value that does not parse becomes null, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that order exports use for a missing field; matched exactly,
# case and spaces included.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a point and fraction), optional exponent; spaces around allowed.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# A form entry, after surrounding white space is stripped: the same number
# without spaces, or nan in any case.
REQUEST_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
REQUEST_NAN_PATTERN = r"^[+-]?[nN][aA][nN]\z"

# Exactly four-digit year, two-digit month, two-digit day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, tokens: list[str] | None = None) -> Column:
    """True when the field is null or one of the missing-value tokens
    (``tokens`` replaces the default list for exports that use others)."""
    c = _col(c)
    return c.isNull() | c.isin(MISSING_TOKENS if tokens is None else tokens)


def null_if_missing(c: Column | str, tokens: list[str] | None = None) -> Column:
    """The field, or null when it is a missing-value token."""
    c = _col(c)
    return F.when(~c.isin(MISSING_TOKENS if tokens is None else tokens), c)


def _finite(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def parse_number(c: Column | str) -> Column:
    """Parse a plain decimal number; anything else (words, '1,234.50',
    '$45.00', 'inf', 'NaN', tokens) and non-finite values give null."""
    c = _col(c)
    value = F.trim(c).try_cast("double")
    return F.when(c.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_date(c: Column | str) -> Column:
    """Parse a yyyy-MM-dd date that exists in the calendar; anything else is null."""
    c = _col(c)
    return F.when(
        c.rlike(DATE_PATTERN) & (F.substring(c, 1, 4) != F.lit("0000")),
        c.try_cast("date"),
    )


def _strip_space(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _request_value(c: Column) -> Column:
    text = _strip_space(c)
    return F.when(text.rlike(REQUEST_NUMBER_PATTERN), text.try_cast("double"))


def request_number_is_valid(c: Column | str) -> Column:
    """True for a decimal or exponent number, or nan in any case, that is not
    infinite; false for null, empty text, words, 'inf' and the like."""
    c = _col(c)
    is_nan = _strip_space(c).rlike(REQUEST_NAN_PATTERN)
    return F.coalesce(is_nan | _finite(_request_value(c)).isNotNull(), F.lit(False))


def parse_request_number(c: Column | str) -> Column:
    """The value of a valid form entry; null for nan and for invalid entries."""
    return _finite(_request_value(_col(c)))
