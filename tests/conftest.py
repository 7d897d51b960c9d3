"""Shared fixtures: a local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and ``odd``, a small copy with NULLs, repeated rows and keys).
"""

from __future__ import annotations

import math
import os

import pytest

from fleetlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[8]", app_name="fleetlens-tests", shuffle_partitions=8,
                            **{"spark.driver.memory": "8g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def _norm(value):
    """A comparable, hashable form of one cell."""
    import datetime as dt

    import numpy as np
    import pandas as pd

    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (np.floating, float)):
        return float(f"{float(value):.9g}")
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((str(k), _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple, np.ndarray)):
        items = list(value)
        if items and isinstance(items[0], tuple) and len(items[0]) == 2 and not isinstance(items[0][0], tuple):
            return tuple(sorted((str(k), _norm(v)) for k, v in items))
        return tuple(_norm(v) for v in items)
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    return value


def rows_of_spark(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duckdb(base_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(base_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(base_dir, name)}')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    rows = [tuple(_norm(v) for v in row) for row in result.fetchall()]
    return cols, rows


def _sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_same_rows(df, base_dir: str, sql: str, ordered: bool = False):
    cols, expected = rows_of_duckdb(base_dir, sql)
    got = rows_of_spark(df)
    assert list(df.columns) == cols, (df.columns, cols)
    if not ordered:
        got, expected = sorted(got, key=_sort_key), sorted(expected, key=_sort_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
