"""Reference SQL (DuckDB dialect) for checking prediction requests."""

from __future__ import annotations


def _stripped(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _valid(c: str) -> str:
    t = _stripped(c)
    number = f"regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return (
        f"coalesce(regexp_full_match({t}, '[+-]?[nN][aA][nN]') "
        f"OR ({number} AND isfinite(TRY_CAST({t} AS DOUBLE))), false)"
    )


def _value(c: str) -> str:
    t = _stripped(c)
    number = f"regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {number} AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END"


VALIDATE_SCORE_REQUESTS_SQL = f"""
SELECT request_id,
       CASE WHEN {_valid('quantity')} AND {_valid('profit')} THEN {_value('quantity')} END AS quantity,
       CASE WHEN {_valid('quantity')} AND {_valid('profit')} THEN {_value('profit')} END AS profit,
       CAST(month(timezone('UTC', requested_at)) AS INTEGER) AS order_month,
       CASE WHEN {_valid('quantity')} AND {_valid('profit')} THEN NULL
            ELSE 'Please enter valid numeric values for quantity and profit.' END AS error
FROM score_requests
"""
