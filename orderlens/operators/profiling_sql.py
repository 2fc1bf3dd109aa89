"""Reference SQL (DuckDB dialect) for the feed profiles. Tests run it beside
the Spark jobs and compare rows."""

from __future__ import annotations

from orderlens.operators.cleaning_sql import _TOKENS, _date, _number

_ORDER_FIELDS = [
    "order_id",
    "order_date",
    "region",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "profit",
    "quantity",
]
_FEED_COLUMNS = [*_ORDER_FIELDS, "source_file", "received_at"]


def _present(c: str) -> str:
    if c in _ORDER_FIELDS:
        return f"({c} IS NOT NULL AND {c} NOT IN ({_TOKENS}))"
    return f"({c} IS NOT NULL)"


def _type_name(c: str) -> str:
    return "timestamp" if c == "received_at" else "string"


PREVIEW_ORDERS_SQL = (
    "SELECT * FROM order_feed ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in ["received_at", "source_file", *_ORDER_FIELDS])
    + " LIMIT 5"
)

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{_type_name(c)}' AS data_type, "
    f"CAST(count(*) FILTER (WHERE {_present(c)}) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM order_feed"
    for c in _FEED_COLUMNS
)

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE NOT {_present(c)}) AS BIGINT) AS missing "
    f"FROM order_feed"
    for c in _FEED_COLUMNS
)

_NUMBERS = "SELECT " + ", ".join(f"{_number(c)} AS {c}" for c in ["sales", "profit", "quantity"]) + " FROM order_feed"

DESCRIBE_NUMERIC_COLUMNS_SQL = f"WITH nums AS ({_NUMBERS})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, "
    f"CAST(sum(CAST({c} AS DECIMAL(38,10))) AS DOUBLE) / count({c}) AS mean, "
    f"stddev_samp({c}) AS std, min({c}) AS min, quantile_cont({c}, 0.25) AS p25, "
    f"quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, max({c}) AS max FROM nums"
    for c in ["sales", "profit", "quantity"]
)

LATE_ORDER_ARRIVALS_SQL = f"""
WITH r AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) - ({_date('order_date')}) AS delay,
         CAST({_number('sales')} AS DECIMAL(38,10)) AS sales
  FROM order_feed
)
SELECT CASE WHEN delay < 0 THEN 'before_order' WHEN delay < 20 THEN 'under_20_days'
            WHEN delay <= 400 THEN '20_to_400_days' ELSE 'over_400_days' END AS arrival_delay,
       CAST(count(*) AS BIGINT) AS orders, CAST(coalesce(sum(sales), 0) AS DOUBLE) AS sales,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM r WHERE delay IS NOT NULL GROUP BY 1
"""
