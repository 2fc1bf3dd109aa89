"""Reference SQL (DuckDB dialect) for the reports. Tests run it beside the
Spark jobs and compare rows."""

from __future__ import annotations

from itertools import combinations

from orderlens.operators.cleaning_sql import CLEAN_ORDERS_SQL, _null_token, _number

TOP_CATEGORIES_SQL = """
SELECT category, CAST(round(sum(sales), 2) AS DOUBLE) AS total_sales
FROM stored_orders GROUP BY category
ORDER BY total_sales DESC NULLS LAST, category NULLS FIRST
"""

REGION_SALES_SQL = """
SELECT region, CAST(round(sum(sales), 2) AS DOUBLE) AS total_sales
FROM stored_orders GROUP BY region
ORDER BY total_sales DESC NULLS LAST, region NULLS FIRST
"""

MONTHLY_REVENUE_SQL = """
SELECT strftime(order_date, '%Y-%m') AS sales_month, CAST(round(sum(sales), 2) AS DOUBLE) AS monthly_revenue
FROM stored_orders GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

# Exact mean in whole cents: round half away from zero of sum/count.
AVERAGE_PROFIT_BY_CATEGORY_SQL = """
WITH g AS (
  SELECT category, sum(CAST(profit * 100 AS HUGEINT)) AS s, count(profit) AS c
  FROM stored_orders GROUP BY category
)
SELECT category,
       CASE WHEN c = 0 THEN NULL
            ELSE sign(s) * ((2 * abs(s) + c) // (2 * c)) / 100.0 END AS average_profit
FROM g ORDER BY average_profit DESC NULLS LAST, category NULLS FIRST
"""

TOP_PRODUCTS_SQL = """
SELECT product_name, category, CAST(round(sum(sales), 2) AS DOUBLE) AS total_sales
FROM stored_orders GROUP BY product_name, category
ORDER BY total_sales DESC NULLS LAST, product_name NULLS FIRST, category NULLS FIRST
LIMIT 5
"""


def _sum_by_sql(key: str, measure: str) -> str:
    return f"""
WITH clean_orders AS ({CLEAN_ORDERS_SQL})
SELECT {key}, CAST(sum(CAST({measure} AS DECIMAL(38,10))) AS DOUBLE) AS {measure}
FROM clean_orders WHERE {key} IS NOT NULL GROUP BY {key}
"""


SALES_BY_REGION_SQL = _sum_by_sql("region", "sales")
SALES_BY_CATEGORY_SQL = _sum_by_sql("category", "sales")
PROFIT_BY_CATEGORY_SQL = _sum_by_sql("category", "profit")

MONTHLY_SALES_TREND_SQL = f"""
WITH clean_orders AS ({CLEAN_ORDERS_SQL}),
monthly AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
         sum(CAST(sales AS DECIMAL(38,10))) AS total
  FROM clean_orders GROUP BY 1
),
calendar AS (
  SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE)
         AS month_start
  FROM monthly HAVING count(*) > 0
)
SELECT c.month_start, CAST(coalesce(m.total, 0) AS DOUBLE) AS sales
FROM calendar AS c LEFT JOIN monthly AS m USING (month_start)
ORDER BY 1
"""

_CORR_COLUMNS = ["sales", "profit", "quantity", "order_month", "order_year"]


def _corr_sql() -> str:
    parts = []
    for a in _CORR_COLUMNS:
        x = f"CAST({a} AS DOUBLE)"
        parts.append(
            f"SELECT '{a}' AS col_a, '{a}' AS col_b, CASE WHEN count({x}) >= 2 AND var_samp({x}) > 0 "
            f"THEN 1.0 END AS corr FROM clean_orders"
        )
    for a, b in combinations(_CORR_COLUMNS, 2):
        xa, xb = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
        both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
        value = (
            f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
            f"AND stddev_samp({xa}) FILTER (WHERE {both}) > 0 "
            f"AND stddev_samp({xb}) FILTER (WHERE {both}) > 0 "
            f"THEN greatest(-1.0, least(1.0, corr({xa}, {xb}))) END"
        )
        parts.append(f"SELECT '{a}', '{b}', {value} FROM clean_orders")
        parts.append(f"SELECT '{b}', '{a}', {value} FROM clean_orders")
    return f"WITH clean_orders AS ({CLEAN_ORDERS_SQL})\n" + "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()

DISTINCT_REGIONS_CATEGORIES_SQL = f"""
WITH clean_orders AS ({CLEAN_ORDERS_SQL}),
v AS (
  SELECT DISTINCT 'region' AS kind, region AS value FROM clean_orders WHERE region IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'category', category FROM clean_orders WHERE category IS NOT NULL
)
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY value) AS INTEGER) AS position FROM v
"""

SALES_DASHBOARD_SQL = f"""
WITH rows AS (
  SELECT {_null_token('category')} AS category, {_null_token('region')} AS region,
         CAST({_number('sales')} AS DECIMAL(38,10)) AS sales,
         CAST({_number('profit')} AS DECIMAL(38,10)) AS profit
  FROM order_feed
),
kept AS (SELECT * FROM rows WHERE sales IS NOT NULL AND profit IS NOT NULL),
totals AS (SELECT sum(sales) AS s, sum(profit) AS p, count(*) AS n FROM kept),
best_category AS (
  SELECT category FROM kept WHERE category IS NOT NULL GROUP BY category ORDER BY sum(sales) DESC, category LIMIT 1
),
best_region AS (
  SELECT region FROM kept WHERE region IS NOT NULL GROUP BY region ORDER BY sum(sales) DESC, region LIMIT 1
)
SELECT coalesce(CAST(round(s, 2) AS DOUBLE), 0.0) AS total_sales,
       coalesce(CAST(round(p, 2) AS DOUBLE), 0.0) AS total_profit,
       CASE WHEN n = 0 THEN 0.0
            ELSE sign(s) * ((2 * abs(CAST(s * 10000000000 AS HUGEINT)) + n * 100000000)
                            // (2 * n * 100000000)) / 100.0 END AS average_order_value,
       coalesce((SELECT category FROM best_category), 'N/A') AS best_category,
       coalesce((SELECT region FROM best_region), 'N/A') AS best_region
FROM totals
"""

CATEGORY_PROFIT_MARGIN_SQL = f"""
WITH clean_orders AS ({CLEAN_ORDERS_SQL}),
t AS (
  SELECT category, sum(CAST(sales AS DECIMAL(38,10))) AS s, sum(CAST(profit AS DECIMAL(38,10))) AS p
  FROM clean_orders WHERE category IS NOT NULL GROUP BY category
)
SELECT category, CAST(s AS DOUBLE) AS sales, CAST(p AS DOUBLE) AS profit,
       CASE WHEN s = 0 THEN NULL ELSE CAST(round(CAST(p AS DECIMAL(38,10)) / s, 4) AS DOUBLE) END AS margin
FROM t
"""

TOP_PRODUCTS_BY_REGION_SQL = f"""
WITH clean_orders AS ({CLEAN_ORDERS_SQL}),
t AS (
  SELECT region, product_name, sum(CAST(sales AS DECIMAL(38,10))) AS s
  FROM clean_orders WHERE region IS NOT NULL GROUP BY region, product_name
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY s DESC, product_name ASC NULLS LAST) AS rank FROM t
)
SELECT region, CAST(rank AS INTEGER) AS rank, product_name, CAST(s AS DOUBLE) AS sales FROM r WHERE rank <= 3
"""
