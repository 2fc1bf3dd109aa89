"""Reference SQL (DuckDB dialect) for the order export read and the typed
order table load."""

from __future__ import annotations

from orderlens.operators.cleaning_sql import CLEAN_ORDERS_SQL

ORDER_EXPORT_TEXT_SQL = """
SELECT order_id, order_date, region, category, sub_category, product_name, sales, profit, quantity
FROM order_feed
"""

LOAD_SALES_TABLE_SQL = f"""
SELECT order_id, order_date, region, category, sub_category, product_name,
       CAST(sales AS DECIMAL(10,2)) AS sales, CAST(profit AS DECIMAL(10,2)) AS profit,
       CAST(round(quantity) AS INTEGER) AS quantity, order_year, order_month
FROM ({CLEAN_ORDERS_SQL})
"""
