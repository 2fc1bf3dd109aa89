"""Reference SQL (DuckDB dialect) for the final results of the streaming
cleaning and monthly revenue jobs over the whole ``order_feed``."""

from __future__ import annotations

from orderlens.operators.cleaning_sql import _FIELDS, _date, _null_token, _number

_GROUPS = (
    "SELECT "
    + ", ".join(f"{_null_token(c)} AS {c}" for c in _FIELDS)
    + ", received_at FROM order_feed"
)

STREAM_CLEAN_FEED_SQL = f"""
WITH g AS (
  SELECT {", ".join(_FIELDS)}, min(received_at) AS first_received_at
  FROM ({_GROUPS}) GROUP BY ALL
),
p AS (
  SELECT order_id, {_date('order_date')} AS order_date, region, category, sub_category, product_name,
         {_number('sales')} AS sales, {_number('profit')} AS profit, {_number('quantity')} AS quantity,
         first_received_at
  FROM g
)
SELECT order_id, order_date, region, category, sub_category, product_name, sales, profit, quantity,
       CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       first_received_at
FROM p
WHERE order_date IS NOT NULL AND sales IS NOT NULL AND sales > 0 AND (quantity IS NULL OR quantity > 0)
"""

STREAM_MONTHLY_REVENUE_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS sales_month,
       CAST(round(sum(CAST(sales AS DECIMAL(38,10))), 2) AS DOUBLE) AS monthly_revenue
FROM ({STREAM_CLEAN_FEED_SQL}) GROUP BY 1
"""

_REJECTED_GROUPS = f"""
SELECT {", ".join(_FIELDS)}, count(*) AS copies,
       CASE WHEN ({_date('order_date')}) IS NULL THEN 'missing_date'
            WHEN ({_number('sales')}) IS NULL THEN 'missing_sales'
            WHEN ({_number('sales')}) <= 0
                 OR (({_number('quantity')}) IS NOT NULL AND ({_number('quantity')}) <= 0) THEN 'not_positive'
       END AS reason
FROM ({_GROUPS}) GROUP BY ALL
"""

STREAM_REJECTED_ORDERS_SQL = f"""
WITH g AS ({_REJECTED_GROUPS})
SELECT {", ".join(_FIELDS)}, reason FROM g WHERE reason IS NOT NULL
UNION ALL
SELECT {", ".join(_FIELDS)}, 'duplicate' FROM g, range(1, copies) AS r(i) WHERE copies > 1
"""
