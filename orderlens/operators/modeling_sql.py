"""Reference SQL (DuckDB dialect) for the holdout split and the fitted
feature fills and slots. Tests run it beside the Spark jobs."""

from __future__ import annotations

from orderlens.operators.cleaning_sql import CLEAN_ORDERS_SQL, _median, _mode

HOLDOUT_SPLIT_SQL = f"""
SELECT *, CAST(('0x' || substr(md5('42:' || order_id), 1, 8)) AS UBIGINT) % 100 < 20 AS is_test
FROM ({CLEAN_ORDERS_SQL})
"""

_TRAIN = f"SELECT * FROM ({HOLDOUT_SPLIT_SQL}) WHERE NOT is_test"

FIT_FEATURE_IMPUTERS_SQL = f"""
WITH train AS ({_TRAIN})
SELECT 'region' AS feature, {_mode('train', 'region')} AS fill_text, CAST(NULL AS DOUBLE) AS fill_number
UNION ALL SELECT 'category', {_mode('train', 'category')}, NULL
UNION ALL SELECT 'quantity', NULL, {_median('train', 'quantity')}
UNION ALL SELECT 'profit', NULL, {_median('train', 'profit')}
UNION ALL SELECT 'order_month', NULL, {_median('train', 'order_month')}
"""

ONE_HOT_REGION_CATEGORY_SQL = f"""
WITH train AS ({_TRAIN}),
v AS (
  SELECT DISTINCT 'region' AS feature, region AS value FROM train WHERE region IS NOT NULL
  UNION ALL SELECT DISTINCT 'category', category FROM train WHERE category IS NOT NULL
)
SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS slot
FROM v
"""
