"""Reference SQL (DuckDB dialect) for the unit price jobs."""

from __future__ import annotations

from orderlens.operators.cleaning_sql import CLEAN_ORDERS_SQL, DROP_INCOMPLETE_ORDERS_SQL

PRICE_OUTLIERS_SQL = f"""
WITH priced AS (
  SELECT *, sales / quantity AS unit_price FROM ({DROP_INCOMPLETE_ORDERS_SQL})
  WHERE product_name IS NOT NULL AND sales > 0 AND quantity > 0
), quartiles AS (
  SELECT product_name, quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3
  FROM priced GROUP BY product_name
)
SELECT order_id, order_date, product_name, sales, quantity, unit_price,
  q1 - 3 * (q3 - q1) AS low_limit, q3 + 3 * (q3 - q1) AS high_limit
FROM priced JOIN quartiles USING (product_name)
WHERE unit_price < low_limit - 1e-9 * q3 OR unit_price > high_limit + 1e-9 * q3
"""

SALES_CHANGE_DRIVERS_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL}),
spellings AS (SELECT category AS spelling, lower(trim(category)) AS folded, count(*) AS n FROM clean GROUP BY category),
standard AS (
  SELECT spelling, first_value(spelling) OVER (PARTITION BY folded ORDER BY n DESC, spelling) AS category FROM spellings
),
yearly AS (
  SELECT s.category, product_name, order_year AS y, sum(CAST(sales AS DECIMAL(18, 4))) AS s, sum(quantity) AS q
  FROM clean JOIN standard s ON clean.category IS NOT DISTINCT FROM s.spelling GROUP BY ALL
),
pairs AS (
  SELECT category, product_name, y, CAST(sum(s1) AS DOUBLE) AS s1, sum(q1) AS q1, CAST(sum(s0) AS DOUBLE) AS s0, sum(q0) AS q0
  FROM (
    SELECT category, product_name, y, s AS s1, q AS q1, 0 AS s0, 0 AS q0 FROM yearly
    UNION ALL SELECT category, product_name, y + 1, 0, 0, s, q FROM yearly
  ) GROUP BY ALL
),
effects AS (
  SELECT category, y, sum(s1) AS sales, sum(s0) AS previous,
    CASE WHEN sum(q0) > 0 THEN (sum(q1) - sum(q0)) * sum(s0) / sum(q0) ELSE 0 END AS volume,
    coalesce(sum(q1 * (s1 / q1 - s0 / q0)) FILTER (q1 > 0 AND q0 > 0), 0) AS price
  FROM pairs GROUP BY ALL
)
SELECT category, CAST(y AS INTEGER) AS order_year, round(sales, 2) AS sales, round(previous, 2) AS previous_sales,
  round(volume, 2) AS volume_effect, round(price, 2) AS price_effect, round(sales - previous - volume - price, 2) AS mix_effect
FROM effects WHERE y > (SELECT min(y) FROM yearly) AND y <= (SELECT max(y) FROM yearly)
"""
