"""Reference SQL (DuckDB dialect) for reading raw order CSV lines from the
``feed_lines`` table. Tests run it beside the Spark job and compare rows."""

from __future__ import annotations

from orderlens.operators.cleaning_sql import _TOKENS
from orderlens.schema import CSV_HEADER, ORDER_FIELDS


def _field(i: int) -> str:
    f = f"fields[{i + 1}]"
    unquoted = (
        f"CASE WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND suffix({f}, '\"') "
        f"THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END"
    )
    return f"CASE WHEN ({unquoted}) IN ({_TOKENS}) THEN NULL ELSE ({unquoted}) END"


_SPLIT = f"""
WITH cleaned AS (
  SELECT file_name, line_no, line,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', '')
              ELSE regexp_replace(line, '\\r$', '') END AS text
  FROM feed_lines
),
headers AS (
  SELECT file_name, bool_and(text = '{CSV_HEADER}') AS header_ok FROM cleaned WHERE line_no = 1 GROUP BY file_name
),
split AS (
  SELECT c.*, coalesce(h.header_ok, false) AS header_ok, regexp_full_match(c.text, '\\s*') AS blank,
         regexp_extract_all(',' || c.text, ',((?:[^",]|"[^"]*(?:"|$))*)', 1) AS fields
  FROM cleaned AS c LEFT JOIN headers AS h USING (file_name)
)
"""

INGEST_CSV_FILES_SQL = (
    _SPLIT
    + "SELECT file_name, line_no, "
    + ", ".join(f"{_field(i)} AS {c}" for i, c in enumerate(ORDER_FIELDS))
    + f" FROM split WHERE header_ok AND line_no > 1 AND NOT blank AND len(fields) = {len(ORDER_FIELDS)}"
)

CSV_QUARANTINE_SQL = (
    _SPLIT
    + "SELECT file_name, line_no, line, 'bad_header' AS reason FROM split WHERE NOT header_ok "
    + "UNION ALL SELECT file_name, line_no, line, 'field_count' FROM split "
    + f"WHERE header_ok AND line_no > 1 AND NOT blank AND len(fields) <> {len(ORDER_FIELDS)}"
)
