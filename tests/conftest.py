"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB
runner for the reference SQL kept beside each job."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from orderlens.session import build_session

TABLES = [
    "order_feed",
    "checked_feed",
    "feed_lines",
    "stored_orders",
    "score_requests",
    "product_catalog",
    "region_factors",
]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="orderlens-tests-")
    session = build_session(
        "orderlens-tests",
        master="local[8]",
        shuffle_partitions=8,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        extra_conf={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")},
    )
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="orderlens-run-")


def duck(sql: str, table_dir: str) -> pd.DataFrame:
    """Run reference SQL in DuckDB with each table registered under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(table_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=columns).astype(object)


def _normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _normalise(value.item())
    if isinstance(value, (list, tuple)):
        return tuple(_normalise(v) for v in value)
    try:
        import decimal

        if isinstance(value, decimal.Decimal):
            return float(value)
    except ImportError:
        pass
    if value is pd.NaT:
        return None
    return value


def rows_of(frame) -> list[tuple]:
    """Rows of a Spark or pandas frame as sortable, normalised tuples."""
    if hasattr(frame, "toPandas"):
        records = [tuple(r) for r in frame.collect()]
    else:
        records = [tuple(r) for r in frame.astype(object).itertuples(index=False, name=None)]
    out = []
    for r in records:
        out.append(tuple(_normalise(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v) for v in r))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual, expected, rel: float = 1e-9) -> None:
    """Multiset equality of rows, floats compared within ``rel``."""
    a = sorted(rows_of(actual), key=_key)
    b = sorted(rows_of(expected), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)) and v is not None:
                assert math.isclose(u, float(v), rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
