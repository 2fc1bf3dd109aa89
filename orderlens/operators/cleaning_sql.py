"""Reference SQL (DuckDB dialect) for the cleaning jobs, over the raw
``order_feed`` table. Tests run it beside the Spark jobs and compare rows."""

from __future__ import annotations

from orderlens.functions.parsing import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_FIELDS = [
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


def _null_token(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _number(c: str) -> str:
    ok = (
        f"regexp_full_match({c}, ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)? *')"
        f" AND isfinite(TRY_CAST(trim({c}) AS DOUBLE))"
    )
    return f"CASE WHEN {ok} THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def _date(c: str) -> str:
    ok = f"regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND substr({c}, 1, 4) <> '0000'"
    return f"CASE WHEN {ok} THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"


def _median(source: str, column: str) -> str:
    """Exact median as the mean of the two middle values."""
    return f"""(SELECT (max(v) FILTER (WHERE rn = (n + 1) // 2) + max(v) FILTER (WHERE rn = n // 2 + 1)) / 2
        FROM (SELECT v, row_number() OVER (ORDER BY v) AS rn, count(*) OVER () AS n
              FROM (SELECT CAST({column} AS DOUBLE) AS v FROM {source} WHERE {column} IS NOT NULL)))"""


def _mode(source: str, column: str) -> str:
    return f"""(SELECT {column} FROM {source} WHERE {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


ORDER_TEXT_SQL = "SELECT " + ", ".join(f"{_null_token(c)} AS {c}" for c in _FIELDS) + " FROM order_feed"

DROP_DUPLICATE_ORDERS_SQL = f"SELECT DISTINCT * FROM ({ORDER_TEXT_SQL})"

PARSE_ORDER_DATES_SQL = f"""
SELECT order_id, order_date AS order_date_text, {_date('order_date')} AS order_date FROM order_feed
"""

COERCE_ORDER_NUMBERS_SQL = f"""
SELECT order_id, {_number('sales')} AS sales, {_number('profit')} AS profit,
       {_number('quantity')} AS quantity
FROM order_feed
"""

_PARSED = f"""
SELECT order_id, {_date('order_date')} AS order_date, region, category, sub_category, product_name,
       {_number('sales')} AS sales, {_number('profit')} AS profit, {_number('quantity')} AS quantity
FROM ({DROP_DUPLICATE_ORDERS_SQL})
"""

DROP_INCOMPLETE_ORDERS_SQL = f"""
SELECT * FROM ({_PARSED}) WHERE order_date IS NOT NULL AND sales IS NOT NULL
"""

FILL_TEXT_MODES_SQL = f"""
WITH complete AS ({DROP_INCOMPLETE_ORDERS_SQL}),
counted AS (
  SELECT 'region' AS column_name, region AS value, count(*) AS n FROM complete WHERE region IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'category', category, count(*) FROM complete WHERE category IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'sub_category', sub_category, count(*) FROM complete WHERE sub_category IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'product_name', product_name, count(*) FROM complete WHERE product_name IS NOT NULL GROUP BY 2
),
ranked AS (
  SELECT column_name, value, n, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rn
  FROM counted
),
names AS (SELECT * FROM (VALUES ('region'), ('category'), ('sub_category'), ('product_name')) AS t(column_name))
SELECT names.column_name, ranked.value AS fill_value, CAST(coalesce(ranked.n, 0) AS BIGINT) AS occurrences
FROM names LEFT JOIN ranked ON names.column_name = ranked.column_name AND ranked.rn = 1
"""

FILL_NUMERIC_MEDIANS_SQL = f"""
WITH complete AS ({DROP_INCOMPLETE_ORDERS_SQL})
SELECT 'profit' AS column_name, {_median('complete', 'profit')} AS median
UNION ALL
SELECT 'quantity', {_median('complete', 'quantity')}
"""

_FILLED = f"""
WITH complete AS ({DROP_INCOMPLETE_ORDERS_SQL}),
fills AS (
  SELECT {_mode('complete', 'region')} AS region, {_mode('complete', 'category')} AS category,
         {_mode('complete', 'sub_category')} AS sub_category,
         {_mode('complete', 'product_name')} AS product_name,
         {_median('complete', 'profit')} AS profit, {_median('complete', 'quantity')} AS quantity
)
SELECT c.order_id, c.order_date,
       coalesce(c.region, f.region) AS region, coalesce(c.category, f.category) AS category,
       coalesce(c.sub_category, f.sub_category) AS sub_category,
       coalesce(c.product_name, f.product_name) AS product_name,
       c.sales, coalesce(c.profit, f.profit) AS profit, coalesce(c.quantity, f.quantity) AS quantity
FROM complete AS c, fills AS f
"""

CLEAN_ORDERS_SQL = f"""
SELECT *, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month
FROM ({_FILLED}) WHERE sales > 0 AND quantity > 0
"""

CHECK_ORDER_DATES_STRICT_SQL = f"""
SELECT order_id, order_date AS order_date_text FROM order_feed
WHERE order_date IS NOT NULL AND order_date NOT IN ({_TOKENS}) AND ({_date('order_date')}) IS NULL
"""

CLEANING_AUDIT_SQL = f"""
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS rows FROM order_feed
UNION ALL SELECT 'distinct', count(*) FROM ({DROP_DUPLICATE_ORDERS_SQL})
UNION ALL SELECT 'complete', count(*) FROM ({DROP_INCOMPLETE_ORDERS_SQL})
UNION ALL SELECT 'clean', count(*) FROM ({CLEAN_ORDERS_SQL})
"""

DUPLICATE_ROW_COUNT_SQL = f"""
SELECT CAST((SELECT count(*) FROM order_feed) - (SELECT count(*) FROM ({DROP_DUPLICATE_ORDERS_SQL})) AS BIGINT)
       AS duplicate_rows
"""

_FIELD_LIST = ", ".join(_FIELDS)

QUARANTINE_REJECTED_ORDERS_SQL = f"""
WITH text AS ({ORDER_TEXT_SQL}),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {_FIELD_LIST}) AS copy_no FROM text
),
complete AS ({DROP_INCOMPLETE_ORDERS_SQL}),
fill AS (SELECT {_median('complete', 'quantity')} AS quantity)
SELECT {_FIELD_LIST},
  CASE WHEN copy_no > 1 THEN 'duplicate'
       WHEN ({_date('order_date')}) IS NULL THEN 'missing_date'
       WHEN ({_number('sales')}) IS NULL THEN 'missing_sales'
       WHEN NOT coalesce(({_number('sales')}) > 0
                AND coalesce({_number('quantity')}, (SELECT quantity FROM fill)) > 0, false)
            THEN 'not_positive'
  END AS reason
FROM numbered
WHERE copy_no > 1 OR ({_date('order_date')}) IS NULL OR ({_number('sales')}) IS NULL
   OR NOT coalesce(({_number('sales')}) > 0
                   AND coalesce({_number('quantity')}, (SELECT quantity FROM fill)) > 0, false)
"""

MODEL_INPUT_TABLE_SQL = f"""
SELECT region, category, quantity, profit, CAST(order_month AS DOUBLE) AS order_month, sales
FROM ({CLEAN_ORDERS_SQL})
"""

_CHECKED = _PARSED.replace("FROM order_feed", "FROM checked_feed")

CLEAN_ORDERS_FOR_EDA_SQL = f"""
WITH parsed AS ({_CHECKED})
SELECT order_id, order_date,
       coalesce(region, {_mode('parsed', 'region')}) AS region,
       coalesce(category, {_mode('parsed', 'category')}) AS category,
       coalesce(sub_category, {_mode('parsed', 'sub_category')}) AS sub_category,
       coalesce(product_name, {_mode('parsed', 'product_name')}) AS product_name,
       sales, coalesce(profit, {_median('parsed', 'profit')}) AS profit, quantity,
       CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month
FROM parsed
"""
