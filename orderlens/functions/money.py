"""Exact sums and half-up rounding of money values.

Double sums depend on the order rows arrive in, so totals are summed as
decimals and turned back into doubles once, at the end. Amounts too large for
those decimals fall back to a double sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any order value with up to ten decimals, summed over
# trillions of rows.
EXACT = "decimal(38,10)"
EXACT_LIMIT = 1e28


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str) -> Column:
    """Exact sum of a double column, as a double (null when no value)."""
    value = _col(c)
    exact = F.try_sum(value.try_cast(EXACT)).cast("double")
    return F.coalesce(F.when(F.max(F.abs(value)) < EXACT_LIMIT, exact), F.sum(value))


def round_half_up(c: Column | str, places: int) -> Column:
    """Round half away from zero to ``places`` decimals, as a double."""
    return F.round(_col(c), places).cast("double")


def money(c: Column | str) -> Column:
    """A money amount rounded half up to cents, as a double."""
    return round_half_up(c, 2)


def exact_mean(total: Column, count: Column) -> Column:
    """Mean from an exact sum and a count; null when count is 0. Ten decimals
    are kept, so that a mean halfway between two cents rounds up."""
    return F.round(F.try_divide(total, count.cast("decimal(20,0)")), 10)


def money_label(c: Column | str) -> Column:
    """A display label such as '$1,234.50' (two decimals, thousands separated)."""
    x = _col(c)
    label = F.concat(F.lit("$"), F.format_number(F.abs(x), 2))
    return F.when(x < 0, F.concat(F.lit("-"), label)).otherwise(label)
