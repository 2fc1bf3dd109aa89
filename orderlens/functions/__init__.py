"""Column expressions shared by the jobs: missing-value tokens, strict number
and date parsing, exact money sums and half-up rounding."""

from orderlens.functions.parsing import (
    MISSING_TOKENS,
    is_missing,
    null_if_missing,
    parse_date,
    parse_number,
    parse_request_number,
    request_number_is_valid,
)
from orderlens.functions.money import exact_mean, exact_sum, money, money_label, round_half_up

__all__ = [
    "MISSING_TOKENS",
    "is_missing",
    "null_if_missing",
    "parse_date",
    "parse_number",
    "parse_request_number",
    "request_number_is_valid",
    "exact_mean",
    "exact_sum",
    "money",
    "money_label",
    "round_half_up",
]
